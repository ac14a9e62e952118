"""Approximate aggregates that stay cheap at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions import month_key
from salescast.operators.orders import daily_order_stats

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_distinct_customers_per_month(headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month of the order date.

    Each header row of a dated order contributes its customer. The header
    rows are grouped once by order (date and the few customers its rows
    name), so they are shuffled once and never joined back. At ``rsd``
    0.01 the standard error is 1 %, so a 5 % bound holds with wide margin;
    the per-month sketch is a few kilobytes however many orders there are.
    """
    per_order = (headers.groupBy("order_id")
                 .agg(F.min("order_date").alias("order_date"),
                      F.collect_set("customer_id").alias("customers"))
                 .where(F.col("order_date").isNotNull()))
    rows = per_order.select(month_key("order_date").alias("year_month"),
                            F.explode("customers").alias("customer_id"))
    return rows.groupBy("year_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))


def approx_daily_quantity_quantiles(headers: DataFrame, lines: DataFrame,
                                    accuracy: int = 10000) -> DataFrame:
    """Per year, the day count and approximate percentiles of day totals.

    ``percentile_approx`` keeps a mergeable summary per year and returns
    values that occur in the data; its rank error is at most days/accuracy.
    """
    days = (daily_order_stats(headers, lines)
            .where((F.col("n_lines") > 0) & F.col("quantity").isNotNull()))
    q = F.percentile_approx("quantity", QUANTILES, accuracy)
    per_year = days.groupBy(F.year("sale_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), q.alias("q"))
    names = ["p01", "p25", "p50", "p75", "p99"]
    return per_year.select("year", "days", *[F.col("q")[i].cast("bigint").alias(n)
                                             for i, n in enumerate(names)])


def heavy_hitter_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all line rows, with their row counts.

    Counting per product combines map-side, so each task ships at most one
    row per product and the shuffle is bounded by the catalogue, not by the
    lines; the counts are therefore exact, which meets any error bound. The
    total is a scalar subquery over the same small per-product table.
    """
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = per_product.agg(F.sum("lines")).scalar()
    return per_product.where(F.col("lines") >= F.lit(share) * total)
