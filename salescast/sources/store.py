"""Table writes: replace, append, named views and versioned snapshots.

A versioned store keeps each write of a group of tables under
``<root>/<table>/v=<n>`` and marks the group committed with an empty
``<root>/_commits/<n>`` file written after all its tables. Readers take the
highest committed version, so a failed or interrupted run leaves the previous
tables readable, and a group of tables is always replaced together.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salescast.sources.warehouse import read_bucketed, write_bucketed

_COMMITS = "_commits"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return that version.

    Results returned earlier keep reading their own version, so a later run never breaks them.
    """
    version = write_versioned(df.sparkSession, path, {"table": df})
    return read_versioned(df.sparkSession, path, "table", version)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append the rows of ``df`` to the table at ``path``."""
    df.write.mode("append").format(fmt).save(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view ``name`` over ``df`` (evaluated on each read)."""
    df.createOrReplaceTempView(name)
    return df


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop ``Path`` (HDFS, S3, local...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, commits = file_system(spark, posixpath.join(root, _COMMITS))
    if not fs.exists(commits):
        return []
    return sorted(int(st.getPath().getName()) for st in fs.listStatus(commits)
                  if st.getPath().getName().isdigit())


def current_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version of a versioned store; ``None`` when empty."""
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def write_versioned(spark: SparkSession, root: str, frames: dict[str, DataFrame], bucket_key: str | None = None) -> int:
    """Write all ``frames`` as the next version of the store at ``root`` and commit them together.

    With ``bucket_key`` the tables are bucketed by that column; pass it to :func:`read_versioned` as well.
    """
    latest = current_version(spark, root)
    version = 1 if latest is None else latest + 1
    for name, df in frames.items():
        path = posixpath.join(root, name, f"v={version}")
        if bucket_key:
            write_bucketed(df, path, bucket_key)
        else:
            df.write.mode("overwrite").parquet(path)
    fs, marker = file_system(spark, posixpath.join(root, _COMMITS, str(version)))
    fs.create(marker, True).close()
    return version


def commit_version(spark: SparkSession, root: str, frames: dict[str, DataFrame], version: int) -> bool:
    """Write ``frames`` as exactly ``version`` and commit it; a version already committed is left as is.

    Streams pass their batch id here, so a batch replayed after a restart
    finds its version committed and changes nothing.
    """
    if version in committed_versions(spark, root):
        return False
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(posixpath.join(root, name, f"v={version}"))
    fs, marker = file_system(spark, posixpath.join(root, _COMMITS, str(version)))
    fs.create(marker, True).close()
    return True


def latest_before(spark: SparkSession, root: str, version: int) -> int | None:
    """Highest committed version below ``version``."""
    earlier = [v for v in committed_versions(spark, root) if v < version]
    return earlier[-1] if earlier else None


def read_versioned(spark: SparkSession, root: str, name: str,
                   version: int | None = None, bucket_key: str | None = None) -> DataFrame:
    """Read table ``name`` of the store at ``root`` at ``version`` (default: the committed one)."""
    if version is None:
        version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    path = posixpath.join(root, name, f"v={version}")
    return read_bucketed(spark, path, bucket_key) if bucket_key else spark.read.parquet(path)


def reload_tables(spark: SparkSession, root: str, frames: dict[str, DataFrame], bucket_key: str | None = None) -> DataFrame:
    """Replace the tables of a store with ``frames`` in one commit.

    Returns one row per table with the rows stored after the job. Running it
    twice on the same batch stores the same tables, never accumulated rows.
    """
    version = write_versioned(spark, root, frames, bucket_key)
    counts = []
    for name in frames:
        stored = read_versioned(spark, root, name, version)
        counts.append(stored.groupBy().count().selectExpr(f"'{name}' AS table_name",
                                                         "CAST(count AS BIGINT) AS row_count"))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def append_changes(changes: DataFrame, path: str, batch: int) -> None:
    """Add ``changes`` (one row per key) to the table at ``path`` as ``batch``; a batch written again replaces itself."""
    changes.write.mode("overwrite").parquet(posixpath.join(path, f"batch={batch}"))


def newest_rows(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The current row of every key in the table that :func:`append_changes` keeps at ``path``: that of its latest batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(path)
    values = [c for c in schema.names if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("row")).select(
        *[F.col(c) if c in keys else F.col(f"row.{c}").alias(c) for c in schema.names])
