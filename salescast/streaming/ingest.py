"""Streaming ingestion: the store feed, order lines and order headers.

* The feed is typed as in the batch load; rejected rows go to a quarantine
  through Spark's exactly-once file sink, and the latest report per store
  and day is kept by a streaming aggregation whose changed rows are appended
  to the store-day table.
* Order lines are appended to the line store by the file sink, whose
  metadata log makes every file count exactly once across restarts.
* Order headers are merged into an order table keyed by ``order_id``: each
  batch appends its rows with the batch's number, and the newest row of an
  order is its current one. Merging a batch again changes nothing.
* Sales per agent and month are summed from a table of order totals that
  headers and lines keep current.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions import month_key
from salescast.plans.breakdowns import AGENT_MONTHLY_SALES_SQL
from salescast.sources import feed, store
from salescast.streaming.common import checkpoint, dealt_by_order, run_until_drained, stream_root, table_stream

_KEYS = ["store_code", "sale_date"]

ORDER_LINE_APPEND_RESTARTABLE_SQL = "SELECT product_id, order_id, quantity, added_at FROM order_lines"


def stream_daily_feed_ingest(spark: SparkSession, data_dir: str, target: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the feed as a stream: quarantine bad rows, keep the latest quantity per store and day."""
    root = stream_root(spark, "feed_ingest", data_dir, target)
    checked = feed.checked_feed(table_stream(spark, data_dir, "daily_feed", max_files_per_trigger))
    quarantine = (feed.quarantined_feed(checked).writeStream.format("parquet")
                  .option("path", posixpath.join(root, "quarantine"))
                  .option("checkpointLocation", checkpoint(root, "checkpoint_quarantine"))
                  .trigger(availableNow=True).start())
    latest = feed.latest_store_days(feed.valid_feed(checked))
    table = posixpath.join(root, "store_days")

    def write(batch: DataFrame, batch_id: int) -> None:
        store.append_changes(batch, table, batch_id)

    query = (latest.writeStream.foreachBatch(write).outputMode("update")
             .option("checkpointLocation", checkpoint(root)).trigger(availableNow=True).start())
    run_until_drained(quarantine)
    run_until_drained(query)
    return store.newest_rows(spark, table, latest.schema, _KEYS)


def order_line_append_restartable(spark: SparkSession, data_dir: str, target: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append streamed order lines to the line store exactly once each, across stops and restarts."""
    root = stream_root(spark, "line_append", data_dir, target)
    lines = table_stream(spark, data_dir, "order_lines", max_files_per_trigger)
    sink = posixpath.join(root, "order_lines")
    query = (lines.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint(root)).trigger(availableNow=True).start())
    run_until_drained(query)
    return spark.read.parquet(sink)


def one_row_per_order(batch: DataFrame) -> DataFrame:
    """One row per order of a batch of headers: the largest, so the choice is repeatable."""
    values = [c for c in batch.columns if c != "order_id"]
    return (batch.groupBy("order_id").agg(F.max(F.struct(*values)).alias("row"))
            .select(*[F.col(c) if c == "order_id" else F.col(f"row.{c}").alias(c) for c in batch.columns]))


def order_header_upsert(spark: SparkSession, data_dir: str, target: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving order header rows into an order table keyed by order id."""
    root = stream_root(spark, "header_upsert", data_dir, target)
    headers = table_stream(spark, data_dir, "order_headers", max_files_per_trigger)
    table = posixpath.join(root, "orders")

    def write(batch: DataFrame, batch_id: int) -> None:
        store.append_changes(one_row_per_order(batch), table, batch_id)

    query = (headers.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint(root)).trigger(availableNow=True).start())
    run_until_drained(query)
    return store.newest_rows(spark, table, headers.schema, ["order_id"])


STREAM_AGENT_MONTHLY_SALES_SQL = f"SELECT agent_id, year_month, orders, lines, quantity FROM ({AGENT_MONTHLY_SALES_SQL})"


def stream_agent_monthly_sales(spark: SparkSession, data_dir: str, target: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders, line rows and quantity per sales agent and month, kept current from streamed headers and lines.

    Both streams feed one running total per order: earliest date, largest
    agent id, lines and quantity. The totals that a batch changes are appended
    to a table of orders. Agents and months are summed from that table, so an
    order whose agent or month changes leaves its former group, and lines count
    whether they come before or after their order.
    """
    root = stream_root(spark, "agent_monthly_sales", data_dir, target)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    headers = table_stream(spark, data_dir, "order_headers", max_files_per_trigger).select(
        "order_id", "order_date", "agent_id", F.lit(0).cast("long").alias("lines"),
        F.lit(None).cast("long").alias("quantity"))
    lines = table_stream(spark, data_dir, "order_lines", max_files_per_trigger).select(
        "order_id", F.lit(None).cast("date").alias("order_date"), F.lit(None).cast("long").alias("agent_id"),
        F.lit(1).cast("long").alias("lines"), "quantity")
    orders = (headers.unionByName(lines).groupBy("order_id")
              .agg(F.min("order_date").alias("order_date"), F.max("agent_id").alias("agent_id"),
                   F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity")))
    table = posixpath.join(root, "orders")

    def write(batch: DataFrame, batch_id: int) -> None:
        store.append_changes(batch, table, batch_id)

    with dealt_by_order(spark, data_dir):
        query = (orders.writeStream.foreachBatch(write).outputMode("update")
                 .option("checkpointLocation", checkpoint(root)).trigger(availableNow=True).start())
    run_until_drained(query)
    dated = store.newest_rows(spark, table, orders.schema, ["order_id"]).where(F.col("order_date").isNotNull())
    return dated.groupBy("agent_id", month_key("order_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"))


def _feed_sql():
    from salescast.plans.feed import _FEED_CTE
    return _FEED_CTE + "SELECT store_code, sale_date, quantity, received_at FROM latest"


# The drained stream holds each store day's latest valid report, as the batch feed jobs define it.
STREAM_DAILY_FEED_INGEST_SQL = _feed_sql()
