"""Column expressions shared by all domains. All are independent of the session time zone."""
