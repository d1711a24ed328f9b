"""Jobs that write lake tables and return the stored data.

Most accept a `data_dir` of Parquet extracts and a `lake_dir`, and require at least one. Without
`data_dir`, a job reads the lake's own bronze tables. Without `lake_dir`, it creates a new lake in
the scratch directory. Reruns against the same lake are incremental.
"""
