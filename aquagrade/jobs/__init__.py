"""Batch jobs. Each takes a SparkSession and a source of input tables, and returns a DataFrame.

Jobs that write also take a `target` directory, which defaults to a new directory under
`spark.checkpoint.dir`. The `sql` directory holds reference queries defining each job's output.
"""
