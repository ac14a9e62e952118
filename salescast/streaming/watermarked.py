"""Daily sales from streamed lines with bounded state: lines too late after their order are dropped.

Headers and lines are joined as streams with watermarks on both sides and a
time bound (a line must be added within ``max_delay_days`` of its order
date), then summed per order day in a one-day event-time window. The
watermarks let Spark discard join and aggregation state once no line can
still arrive for a day, so state stays proportional to the open days and
each day's total is emitted once, when it is final. Header copies and
corrections are collapsed per order within the watermark; lines without a
time, and orders without a date, have no event time and are left out.
Lines of one order and day are summed before they enter the state, which
lies in RocksDB, so its size is not bound by executor memory.

A day stays open until later input moves the watermark past it. The result adds
the open days, summed from the tables as far as they have arrived.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.orders import dated_orders
from salescast.session import ship_package
from salescast.sources import store
from salescast.sources.tables import scan_table
from salescast.streaming.common import checkpoint, run_until_drained, stream_root, table_stream


# State in RocksDB, uploading only what a batch changed and without a look-up per write to count rows.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _sum_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per order and day of each batch, with the time of its latest line."""
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by(["line_order_id", "day"], use_threads=False).aggregate(
            [("quantity", "sum"), ("day", "count"), ("added_ts", "max")])
        yield from sums.select(["line_order_id", "quantity_sum", "day_count", "added_ts_max"]).rename_columns(
            ["line_order_id", "quantity", "lines", "added_ts"]).to_batches()


def summed_lines(lines: DataFrame) -> DataFrame:
    """Timed lines with those of one order and day summed where they lie together in the input.

    Lines of an order mostly arrive together, so far fewer rows are shuffled and
    kept. A line counts by the day it was added, so no total changes.
    """
    timed = (lines.where(F.col("added_at").isNotNull())
             .select(F.col("order_id").alias("line_order_id"), F.col("quantity").cast("bigint").alias("quantity"),
                     F.col("added_at").cast("timestamp").alias("added_ts"))
             .withColumn("day", F.to_date("added_ts")))
    return timed.mapInArrow(_sum_neighbours, "line_order_id bigint, quantity bigint, lines bigint, added_ts timestamp")


def watermarked_daily_sales(headers: DataFrame, lines: DataFrame, max_delay_days: int = 2) -> DataFrame:
    """Windowed daily totals of lines joined to their orders within the allowed delay."""
    delay = f"{max_delay_days} days"
    orders = (headers.where(F.col("order_date").isNotNull())
              .select("order_id", F.col("order_date").cast("timestamp").alias("order_ts"))
              .withWatermark("order_ts", delay)
              .dropDuplicatesWithinWatermark(["order_id"]))
    timed = summed_lines(lines).withWatermark("added_ts", delay)
    joined = orders.join(timed, F.expr(
        f"line_order_id = order_id AND added_ts >= order_ts AND added_ts < order_ts + INTERVAL {max_delay_days + 1} DAYS"))
    return (joined.groupBy(F.window("order_ts", "1 day"))
            .agg(F.sum("quantity").alias("quantity"), F.sum("lines").alias("lines"))
            .select(F.to_date(F.col("window.start")).alias("sale_date"), "quantity", "lines"))


def stream_daily_sales_watermarked(spark: SparkSession, data_dir: str, max_delay_days: int = 2,
                                   target: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily totals of lines that arrived within ``max_delay_days`` of their order's date.

    ``final`` tells the days that the stream has closed from those that may still grow.
    """
    ship_package(spark)
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    root = stream_root(spark, "daily_sales_watermarked", data_dir, target)
    headers = table_stream(spark, data_dir, "order_headers", max_files_per_trigger)
    lines = table_stream(spark, data_dir, "order_lines", max_files_per_trigger)
    sink = posixpath.join(root, "daily_sales")
    query = (watermarked_daily_sales(headers, lines, max_delay_days).writeStream
             .format("parquet").outputMode("append").option("path", sink)
             .option("checkpointLocation", checkpoint(root)).trigger(availableNow=True).start())
    run_until_drained(query)
    closed = spark.createDataFrame([], "sale_date date, quantity bigint, lines bigint")
    if store.path_exists(spark, sink):
        closed = closed.unionByName(spark.read.parquet(sink))
    last = closed.agg(F.max("sale_date")).first()[0]
    orders = dated_orders(scan_table(spark, data_dir, "order_headers", ["order_id", "order_date"]))
    if last is not None:
        orders = orders.where(F.col("order_date") > F.lit(last))
    in_time = F.to_date("added_at").between(F.col("order_date"), F.date_add("order_date", max_delay_days))
    still_open = (scan_table(spark, data_dir, "order_lines", ["order_id", "quantity", "added_at"]).join(orders, "order_id").where(in_time)
                  .groupBy(F.col("order_date").alias("sale_date")).agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines")))
    return closed.withColumn("final", F.lit(True)).unionByName(still_open.withColumn("final", F.lit(False)))
