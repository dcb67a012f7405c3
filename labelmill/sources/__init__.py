"""Data sources: Parquet folders, the Spark catalog, PostgreSQL, and files of categorized records."""
