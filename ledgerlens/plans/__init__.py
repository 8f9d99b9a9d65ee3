"""The analysis jobs.

Each module holds DataFrame-to-DataFrame transforms and, for each job, a
function of ``(spark, tables_dir)`` that reads the tables it needs, runs the
transform and performs the job's writes.  SQL constants beside a job state
the same result in DuckDB's dialect, over views named after the tables.
"""
