"""Sales roll-ups: the daily series, month-by-weekday reports and sales breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions import exact_ratio_2dp, month_key, weekday_number
from salescast.operators.orders import (
    daily_order_stats,
    dated_lines,
    dated_orders,
    order_facts,
    order_line_totals,
    order_tasks,
)

WEEKDAY_COLUMNS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def daily_sales(headers: DataFrame, lines: DataFrame, bucketed: bool = False) -> DataFrame:
    """The daily sales series: one row per order date with lines, quantity summed, date order.

    Days without lines are absent; quantity is NULL when every line quantity is NULL.
    Tables ``bucketed`` by order are not shuffled.
    """
    return (daily_order_stats(headers, lines, bucketed).where(F.col("n_lines") > 0)
            .select("sale_date", "quantity").orderBy("sale_date"))


def counted_days(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Days that take part in weekday means: with lines and a non-NULL total.

    Columns: sale_date, year_month, weekday (ISO), n_orders, quantity.
    """
    return (daily_order_stats(headers, lines)
            .where((F.col("n_lines") > 0) & F.col("quantity").isNotNull())
            .select("sale_date", month_key("sale_date").alias("year_month"),
                    weekday_number("sale_date", "iso").alias("weekday"), "n_orders", "quantity"))


def weekday_month_avg(days: DataFrame, weighted: bool = True) -> DataFrame:
    """Mean day total per (month, ISO weekday), 2 decimals, half away from zero.

    Weighted, a day counts once per order of that day (orders without lines
    included), i.e. ``sum(T*N) / sum(N)``; unweighted it is the plain mean.
    Input: output of :func:`counted_days`. Columns: year_month, weekday, days, mean_quantity.
    """
    if weighted:
        num = F.sum(F.col("quantity").cast("decimal(38,0)") * F.col("n_orders"))
        den = F.sum("n_orders")
    else:
        num, den = F.sum("quantity"), F.count(F.lit(1))
    return (days.groupBy("year_month", "weekday")
            .agg(F.count(F.lit(1)).alias("days"), num.alias("num"), den.alias("den"))
            .select("year_month", "weekday", "days",
                    exact_ratio_2dp("num", "den").alias("mean_quantity")))


def weekday_pivot(avg: DataFrame, key: str | list[str] = "year_month",
                  value: str = "mean_quantity") -> DataFrame:
    """One row per key with columns mon..sun; a weekday without a value is NULL.

    The seven weekday values are given to ``pivot`` so Spark runs no job to discover them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    wide = avg.groupBy(*keys).pivot("weekday", list(range(1, 8))).agg(F.first(value))
    return wide.select(*keys, *[F.col(str(i)).cast("double").alias(name)
                                for i, name in enumerate(WEEKDAY_COLUMNS, start=1)])


def weekday_month_pivot(headers: DataFrame, lines: DataFrame, weighted: bool = True) -> DataFrame:
    """The month-by-weekday report: one row per month, mon..sun order-weighted means."""
    return weekday_pivot(weekday_month_avg(counted_days(headers, lines), weighted))


def monthly_sales_yoy(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly totals with the change against the same month one year earlier."""
    monthly = (daily_order_stats(headers, lines).where(F.col("n_lines") > 0)
               .groupBy(F.trunc("sale_date", "month").alias("month"))
               .agg(F.sum("quantity").cast("bigint").alias("quantity")))
    prior = monthly.select(F.add_months("month", 12).alias("month"),
                           F.col("quantity").alias("prior_quantity"))
    joined = monthly.join(prior, "month", "left")
    change = F.when(F.col("prior_quantity") != 0,
                    (F.col("quantity") - F.col("prior_quantity")) / F.col("prior_quantity"))
    return joined.select(month_key("month").alias("year_month"), "quantity", "prior_quantity",
                         change.cast("double").alias("change"))


def _lines_by_product_day(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Dated lines, those of one product and day together, in more tasks for more lines."""
    return dated_lines(headers, lines).repartition(order_tasks(lines), "product_id", "sale_date")


def product_daily_sales(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product and order date: quantity (NULL if all NULL) and line rows."""
    return (_lines_by_product_day(headers, lines).groupBy("product_id", "sale_date")
            .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                 F.count(F.lit(1)).alias("lines")))


def clean_label(c) -> F.Column:
    """Trim, collapse inner white space to one space, lower-case; blank becomes NULL."""
    text = F.col(c) if isinstance(c, str) else c
    cleaned = F.lower(F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""),
                                       r"(?U)\s+", " "))
    return F.when(cleaned != "", cleaned)


def category_daily_sales(headers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Daily quantity per cleaned category; unknown products and blank categories are NULL.

    Lines are first summed per (product, day), so the category lookup sees one
    row per product-day. Only the catalogue is held in memory there; sorting
    both sides would take more of it for more product-days.
    """
    per_product = product_daily_sales(headers, lines)
    catalogue = products.select("product_id", clean_label("category").alias("category"))
    return (per_product.join(catalogue.hint("shuffle_hash"), "product_id", "left")
            .groupBy("category", "sale_date")
            .agg(F.sum("quantity").cast("bigint").alias("quantity")))


def agent_monthly_sales(headers: DataFrame, lines: DataFrame, agents: DataFrame) -> DataFrame:
    """Orders, line rows and quantity per (agent, month); the agent's team attached."""
    orders = order_facts(headers).where(F.col("order_date").isNotNull())
    per_order = orders.join(order_line_totals(lines), "order_id", "left")
    monthly = per_order.groupBy("agent_id", month_key("order_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"))
    teams = agents.select("agent_id", "team")
    return monthly.join(teams, "agent_id", "left").select(
        "agent_id", "year_month", "team", "orders", "lines", "quantity")


def customer_purchase_summary(headers: DataFrame, lines: DataFrame,
                              customers: DataFrame) -> DataFrame:
    """Per customer on an order: orders, quantity, first and last day, cleaned city.

    Orders are summed per customer before the customer table is joined, so a
    customer that places a large share of orders is one row at the join.
    """
    orders = order_facts(headers)
    per_order = orders.join(order_line_totals(lines), "order_id", "left")
    summary = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"))
    known = customers.select("customer_id", clean_label("city").alias("city"),
                             F.lit(True).alias("known"))
    return summary.join(known, "customer_id", "left").select(
        "customer_id", F.coalesce("known", F.lit(False)).alias("known"), "city",
        "orders", "quantity", "first_day", "last_day")


def top_products_per_month(headers: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest quantity per month, ranked 1..k, ties by product id.

    Products are summed per month first; each month's ranking window then
    holds at most one row per catalogue product.
    """
    monthly = (dated_lines(headers, lines)
               .groupBy(month_key("sale_date").alias("year_month"), "product_id")
               .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity")))
    w = Window.partitionBy("year_month").orderBy(F.desc("quantity"), F.asc("product_id"))
    return (monthly.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("year_month", "rank", "product_id", "quantity"))


def order_size_distribution(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """How many dated orders have each number of line rows, per year."""
    sizes = dated_orders(headers).join(order_line_totals(lines), "order_id", "left")
    return (sizes.groupBy(F.year("order_date").cast("int").alias("year"),
                          F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("lines_per_order"))
            .agg(F.count(F.lit(1)).alias("orders")))


def hot_key_daily_share(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per day, the product with the most line rows (ties to the smallest id) and its share.

    Lines are dealt by product and day: a best-selling product that holds a
    large share of rows never lands in one task whole.
    """
    per_product = (_lines_by_product_day(headers, lines).groupBy("sale_date", "product_id")
                   .agg(F.count(F.lit(1)).alias("lines")))
    best = per_product.groupBy("sale_date").agg(
        F.max(F.struct(F.col("lines"), (-F.col("product_id")).alias("neg_id"))).alias("top"),
        F.sum("lines").alias("day_lines"))
    return best.select("sale_date", (-F.col("top.neg_id")).alias("product_id"),
                       F.col("top.lines").alias("lines"),
                       (F.col("top.lines") / F.col("day_lines")).cast("double").alias("share"))


def daily_sales_preview(series: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest days of a series in date order (a distributed top-n)."""
    return series.orderBy(F.asc("sale_date")).limit(n)


__all__ = [
    "WEEKDAY_COLUMNS", "agent_monthly_sales", "category_daily_sales", "clean_label",
    "counted_days", "customer_purchase_summary", "daily_sales", "daily_sales_preview",
    "dated_orders", "hot_key_daily_share", "monthly_sales_yoy", "order_size_distribution",
    "product_daily_sales", "top_products_per_month", "weekday_month_avg",
    "weekday_month_pivot", "weekday_pivot",
]
