"""Whole jobs.  Each public ``*_job(spark, tables_dir)`` function reads the
tables it needs from a folder of Parquet tables and returns its result."""
