"""User-facing jobs and reports. Each takes a Spark session and a data directory, and returns a DataFrame.

Jobs that accept an ``output_dir`` write under it, defaulting to a new directory in ``spark.checkpoint.dir``, and can
be rerun or restarted there. Each ``*_sql`` module reproduces the corresponding module's results in plain DuckDB SQL as
an independent check.
"""
