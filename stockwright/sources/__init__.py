"""Read export folders and Parquet tables, and write tables idempotently."""
