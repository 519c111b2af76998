"""Data quality checks that quantify invalid input and keep it out of the warehouse."""
