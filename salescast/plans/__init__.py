"""End-to-end jobs over the tables of a data folder.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame. Jobs that store results write below the shared folder named by
``spark.checkpoint.dir`` unless given another location. Where a job's result
can be stated in SQL, the SQL text sits beside the job as a constant named
``<JOB>_SQL``; it is written for DuckDB over the same tables registered as
views under their table names, and the tests compare the two.
"""
