"""talentflow: hiring-data ingest and reporting on Apache Spark.

The library loads upload feeds of departments, jobs and hires, cleans and
validates them, sets bad records aside with a reason, merges the rest into
keyed tables in arrival order, and reports on the stored tables.  Every step
is a function over DataFrames built from Spark's own column expressions, so
Catalyst plans it and the work scales with the cluster.

Packages:
    sources    readers for the stored tables, raw feeds and CSV files; writers
    functions  column expressions (null tokens, ids, timestamps, padding)
    operators  DataFrame operators (records, cleaning, merge, checks, reports)
    plans      whole jobs: upload decisions, the load, the report jobs
    streaming  Structured Streaming versions of the load and its outputs
"""

__version__ = "0.1.0"
