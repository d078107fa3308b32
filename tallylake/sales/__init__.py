"""Sales and price reports over silver and gold."""
