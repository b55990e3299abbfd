"""Batch jobs.

Each job takes a SparkSession and the location of the input tables, and returns its result as a DataFrame.
Jobs that write data also take `work_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `*_sql` modules compute the same results in DuckDB SQL, as independent reference implementations.
"""
