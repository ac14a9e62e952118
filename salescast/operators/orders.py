"""Canonical orders and per-order line totals.

Order headers arrive dirty: exact copies, corrections that repeat an
``order_id`` with other values, and NULL dates. Every roll-up therefore works
on *canonical orders*: one row per distinct ``order_id``, dated by its
earliest non-null ``order_date``. Lines are aggregated to one row per order
before they meet the orders, and both sides arrive hash-partitioned on
``order_id`` (the aggregate's shuffle doubles as the join's).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Lines that one task sorts and groups where the lines of an order meet.
LINES_PER_TASK = 500_000


def order_tasks(lines: DataFrame) -> int:
    """How many tasks to deal ``lines`` over by order, so that a task's share does not grow with the table.

    Counting a stored table reads only the row counts in its files.
    """
    return max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(lines.count() / LINES_PER_TASK))


def order_facts(headers: DataFrame) -> DataFrame:
    """One row per distinct order: earliest non-null date, largest agent, smallest customer.

    Columns: order_id, order_date, agent_id, customer_id, header_rows.
    """
    return headers.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.max("agent_id").alias("agent_id"),
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("header_rows"),
    )


def dated_orders(headers: DataFrame) -> DataFrame:
    """Distinct orders with their earliest non-null date; undated orders are left out."""
    return (headers.select("order_id", "order_date")
            .groupBy("order_id").agg(F.min("order_date").alias("order_date"))
            .where(F.col("order_date").isNotNull()))


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per order: line rows (copies included), quantity sum (NULL if all NULL), non-NULL quantities."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("quantity"),
        F.count("quantity").alias("n_quantities"),
    )


def daily_order_stats(headers: DataFrame, lines: DataFrame, bucketed: bool = False) -> DataFrame:
    """Per order date: distinct orders (with or without lines), line rows and quantity.

    Columns: sale_date, n_orders, n_lines, quantity (NULL when no line has one).
    Tables ``bucketed`` by order are joined as they are stored.
    """
    if not bucketed:
        tasks = order_tasks(lines)
        headers, lines = headers.repartition(tasks, "order_id"), lines.repartition(tasks, "order_id")
    per_order = dated_orders(headers).join(order_line_totals(lines), "order_id", "left")
    return per_order.groupBy(F.col("order_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def dated_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line row of a dated order, with the order's date as ``sale_date``."""
    tasks = order_tasks(lines)
    orders = dated_orders(headers.repartition(tasks, "order_id")).withColumnRenamed("order_date", "sale_date")
    return lines.repartition(tasks, "order_id").join(orders, "order_id", "inner")
