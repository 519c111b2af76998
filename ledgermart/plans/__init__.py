"""The customer table and the ETL tasks that publish it."""
