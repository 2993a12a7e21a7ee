"""Reading raw inputs and publishing outputs: Parquet scans, CSV, views and tables."""
