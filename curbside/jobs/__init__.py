"""Jobs that load the warehouse and keep its orders and metrics tables up to date."""
