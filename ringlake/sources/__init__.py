"""Data sources: JSON landing files, a message broker and Parquet extracts."""
