"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings every session of the library relies on: UTC wall clock so dates
# never shift, adaptive execution for runtime re-planning (partition
# coalescing, skew-join splitting, broadcast conversion from real sizes).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove lineage checkpoints once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Settings for large clusters, to merge into ``conf``: start with many shuffle
# partitions and let adaptive execution coalesce them to the advisory size, so
# no partition outgrows executor memory; read Parquet in splits of that size.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "salescast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    ``conf`` entries override the defaults; on a cluster ``master`` stays
    ``None`` so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, stream checkpoints and lineage cuts below it, so
    every executor can reach them. Raises when no such folder is configured.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the shared folder."""
    return posixpath.join(shared_dir(spark), "salescast", name, uuid.uuid4().hex)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Reliable checkpoints survive the loss of executors, unlike cached blocks.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers.

    Jobs that run Python inside tasks (grouped model fits, stream state,
    ranking) need the package on every executor. Clusters normally install
    it or pass it with ``--py-files``; for sessions where neither happened,
    this zips the package on the driver and hands it to Spark, which ships
    it to every executor.
    """
    import os
    import shutil
    import tempfile

    import salescast

    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(salescast.__file__))
    out = tempfile.mkdtemp(prefix="salescast-pkg-")
    archive = shutil.make_archive(os.path.join(out, "salescast"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="salescast")
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)
