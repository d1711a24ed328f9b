"""Storage layer: Parquet tables with atomic commits, organized as a data lake."""
