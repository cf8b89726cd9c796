"""Zone readers and writers: raw JSON lines, curated and summary Parquet."""
