"""Structured Streaming jobs that keep sales results current as data arrives.

Sources are folders of Parquet files read with the file stream source; every
query keeps its progress in a checkpoint below the shared folder, so a
stopped job resumes where it stopped. Results are written by ``foreachBatch``
as one committed version per micro-batch id (or by Spark's exactly-once file
sink), so a batch replayed after a failure neither loses nor doubles rows.
"""
