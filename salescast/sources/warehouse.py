"""Order tables stored for the two ways they are read: by order and by month.

*Bucketed* tables hold their rows in a fixed number of buckets of a key, each
sorted by it. Tables with the same key and number of buckets are aggregated and
joined on it without a shuffle: bucket n of the one meets bucket n of the other
in one task.

*Monthly* tables have a folder per month, so a query that names some months
opens only their folders, and a write replaces only the months it holds.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Choose the number so that one bucket of the largest table fits a task; tables that are joined need the same.
BUCKETS = 64


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> None:
    """Store ``df`` at ``path``, one file per bucket of ``key``, sorted by it."""
    name = f"bucketed_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    df.sparkSession.sql(f"DROP TABLE {name}")  # the files stay; read_bucketed names them again


def read_bucketed(spark: SparkSession, path: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """The table that :func:`write_bucketed` stored at ``path`` with the same ``key`` and ``buckets``."""
    name = "bucketed_" + hashlib.md5(f"{path} {key} {buckets}".encode()).hexdigest()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
              f"INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)


def month_of(day: str) -> Column:
    """The month of a day as ``yyyy-MM``, which names its folder."""
    return F.date_format(day, "yyyy-MM").alias("month")


def write_monthly(df: DataFrame, path: str, observation: Observation | None = None, *metrics: Column) -> None:
    """Store ``df``, which has a column ``month``, by month; months that it lacks stay as they are at ``path``.

    ``observation`` receives the ``metrics`` over the stored rows, gathered while they are written.
    """
    if observation is not None:
        df = df.observe(observation, *metrics)
    # Rebalancing gives each month few files and splits those too large for a task.
    (df.hint("rebalance", F.col("month")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def read_monthly(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows stored at ``path`` by :func:`write_monthly`; ``schema`` names their columns other than ``month``."""
    return spark.read.schema(StructType([*schema.fields, StructField("month", StringType())])).parquet(path)
