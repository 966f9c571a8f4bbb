"""Jobs over a folder of source tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

A job reads the Parquet tables it needs with their declared schemas, runs
the operators and, where it is a writing job, writes its outputs below the
session's shared folder (``spark.checkpoint.dir``) and returns what it wrote.
"""
