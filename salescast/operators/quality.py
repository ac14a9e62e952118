"""Data-quality checks on orders and order lines: missing partners, replays, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators.orders import order_facts, order_line_totals, order_tasks

LINE_COLUMNS = ["product_id", "order_id", "quantity", "added_at"]


def orders_without_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct orders with no line row: earliest non-null date and header row count."""
    line_orders = lines.select("order_id").distinct()
    return (order_facts(headers).join(line_orders, "order_id", "left_anti")
            .select("order_id", "order_date", "header_rows"))


def orphan_order_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order id that only order lines know: line rows, quantity and added_at range."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.min("added_at").alias("first_added"),
        F.max("added_at").alias("last_added"))
    known = headers.select("order_id").distinct()
    return per_order.join(known, "order_id", "left_anti")


def line_replay_dedup(lines: DataFrame) -> DataFrame:
    """One row per distinct line (NULL equals NULL) with how many copies arrived."""
    return lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def surplus_order_product_pairs(lines: DataFrame) -> DataFrame:
    """(order, product) pairs on two or more rows, with how many of those rows differ.

    One shuffle on ``order_id`` serves both aggregations: grouping by all four
    columns and then by (order, product) are both clustered on ``order_id``.
    Partitioning on the order, not the product, keeps a best-selling product
    from piling into one task.
    """
    distinct_rows = (lines.repartition(order_tasks(lines), "order_id")
                     .groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    return (distinct_rows.groupBy("order_id", "product_id")
            .agg(F.sum("copies").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2))


__all__ = ["line_replay_dedup", "order_line_totals", "orders_without_lines",
           "orphan_order_lines", "surplus_order_product_pairs"]
