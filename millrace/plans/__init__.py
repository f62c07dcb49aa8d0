"""End-to-end jobs. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Jobs that write output take ``output_dir``, which must be empty and defaults to a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules compute the same results in DuckDB SQL, as an
independent reference for the tests.
"""
