"""Streaming jobs that read an input table's Parquet files and maintain tables in `target`.

Each job takes a session and the input folder, and returns its output table once it has caught up.
No watermark is set, because late rows must never be dropped. When rerun with the same `target`, a
job resumes from its checkpoint. The `sql` folder holds the reference SQL for each job's output.
"""
