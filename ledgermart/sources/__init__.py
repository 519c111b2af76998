"""Read app exports from Parquet, CSV or delivered files and parse them into typed records."""
