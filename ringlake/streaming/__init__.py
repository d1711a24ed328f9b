"""Incremental building blocks. Each processes new data, stops, and resumes on the next run."""
