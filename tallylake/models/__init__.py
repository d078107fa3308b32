"""Store, product range and demand models built on the silver layer."""
