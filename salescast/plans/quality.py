"""Data-quality jobs on orders and order lines, and the table reload."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import quality
from salescast.operators.sales import daily_sales
from salescast.session import shared_dir
from salescast.sources import store
from salescast.sources.tables import scan_table

ORDERS_WITHOUT_LINES_SQL = """
SELECT h.order_id, min(h.order_date) AS order_date, CAST(count(*) AS BIGINT) AS header_rows
FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = h.order_id)
GROUP BY h.order_id"""


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that have no order lines at all."""
    headers = scan_table(spark, data_dir, "order_headers", ["order_id", "order_date", "agent_id", "customer_id"])
    lines = scan_table(spark, data_dir, "order_lines", ["order_id"])
    return quality.orders_without_lines(headers, lines)


ORPHAN_ORDER_LINES_SQL = """
SELECT l.order_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(l.quantity) AS BIGINT) AS quantity,
       min(l.added_at) AS first_added, max(l.added_at) AS last_added
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)
GROUP BY l.order_id"""


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order never arrived, summarised per missing order id."""
    headers = scan_table(spark, data_dir, "order_headers", ["order_id"])
    lines = scan_table(spark, data_dir, "order_lines", ["order_id", "quantity", "added_at"])
    return quality.orphan_order_lines(headers, lines)


SURPLUS_ORDER_PRODUCT_PAIRS_SQL = """
WITH d AS (
    SELECT order_id, product_id, quantity, added_at, count(*) AS copies
    FROM order_lines GROUP BY ALL)
SELECT order_id, product_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM d GROUP BY order_id, product_id HAVING sum(copies) >= 2"""


def surplus_order_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order, product) pairs on more than one line: exact replays versus conflicting repeats."""
    return quality.surplus_order_product_pairs(scan_table(spark, data_dir, "order_lines"))


LINE_REPLAY_DEDUP_SQL = """
SELECT product_id, order_id, quantity, added_at, CAST(count(*) AS BIGINT) AS copies
FROM order_lines GROUP BY ALL"""


def line_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that arrived more than once collapsed, with the number of copies."""
    return quality.line_replay_dedup(scan_table(spark, data_dir, "order_lines"))


RELOAD_SALES_TABLES_SQL = """
SELECT 'order_headers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM order_headers
UNION ALL
SELECT 'order_lines', CAST(count(*) AS BIGINT) FROM order_lines"""


def reload_sales_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the stored order and order-line tables with the batch in one commit.

    Both tables are written as a new version and committed together; until
    the commit the previous version stays the readable one. They are bucketed
    and sorted by ``order_id``, so roll-ups over them shuffle neither.
    """
    batch = {"order_headers": scan_table(spark, data_dir, "order_headers"),
             "order_lines": scan_table(spark, data_dir, "order_lines")}
    return store.reload_tables(spark, target or _sales_tables(spark), batch, "order_id")


def _sales_tables(spark: SparkSession) -> str:
    return posixpath.join(shared_dir(spark), "salescast", "warehouse", "sales_tables")


STORED_DAILY_SALES_SQL = """
WITH orders AS (
    SELECT order_id, min(order_date) AS sale_date FROM order_headers GROUP BY order_id HAVING min(order_date) IS NOT NULL)
SELECT sale_date, CAST(sum(quantity) AS BIGINT) AS quantity FROM orders JOIN order_lines USING (order_id) GROUP BY sale_date"""


def stored_daily_sales(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Reload the order tables and roll the stored ones up to the daily series, without a shuffle by order."""
    root = target or _sales_tables(spark)
    reload_sales_tables(spark, data_dir, root)
    version = store.current_version(spark, root)
    headers, lines = (store.read_versioned(spark, root, name, version, "order_id") for name in ("order_headers", "order_lines"))
    return daily_sales(headers, lines, bucketed=True)
