"""Stock reports on the silver layer. Stock is measured at the start of the day, before sales."""
