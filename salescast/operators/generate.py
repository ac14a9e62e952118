"""Set-based generation of seasonal orders and order lines.

Everything is built on executors from small driving tables: one row per
calendar day, then per-day plans, then orders and lines. Random draws are
keyed md5 hashes (:mod:`salescast.functions.keyed`), so the same seed gives
the same tables whatever the partitioning or retries.

Notation: ``t`` is days since 1 January of the first year, ``w`` the weekday
scale, ``z`` a keyed standard normal draw.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions import (
    clamp_non_negative,
    compose_timestamp,
    harmonic,
    keyed_hash,
    keyed_normal,
    keyed_uniform,
    weekday_number,
)
from salescast.operators.ranking import global_row_number

DEFAULT_SEED = 42
DEFAULT_START_ID = 1000
# Orders of one day are expanded in chunks of this size, so a day with a very
# large plan is spread over many tasks instead of one.
ORDER_CHUNK = 10000
# Products ranked by one task, over all of its days.
POOLED_PER_TASK = 500_000


def calendar_spine_for_years(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """One row per day from 1 January ``first_year`` to 31 December ``last_year``."""
    years = spark.range(1).select(F.lit(first_year).alias("first_year"),
                                  F.lit(last_year).alias("last_year"))
    return calendar_spine(years)


def calendar_spine(years: DataFrame) -> DataFrame:
    """Days of the span given by a one-row frame with ``first_year`` and ``last_year``.

    Columns: day, t (days since the first 1 January), month, year, weekday (ISO).
    """
    start = F.make_date(F.col("first_year"), F.lit(1), F.lit(1))
    end = F.make_date(F.col("last_year"), F.lit(12), F.lit(31))
    days = years.select(start.alias("start"), F.explode(F.sequence(start, end)).alias("day"))
    return days.select("day", F.datediff("day", "start").cast("int").alias("t"),
                       F.month("day").cast("int").alias("month"),
                       F.year("day").cast("int").alias("year"),
                       weekday_number("day", "iso").alias("weekday"))


def month_scale(month: Column) -> Column:
    """``1 + 0.06(m-1)`` for months before July, else ``1.3 - 0.06(m-7)``; June and July are 1.3."""
    return F.when(month < 7, F.lit(1.0) + F.lit(0.06) * (month - 1)).otherwise(
        F.lit(1.3) - F.lit(0.06) * (month - 7))


def weekday_scale(weekday: Column, amplitude: float = 0.3) -> Column:
    """``1 + a(1 - sin(2*pi*(d-1)/7))`` for ISO weekday d: lowest mid-week, highest Saturday."""
    return F.lit(1.0) + F.lit(amplitude) * (F.lit(1.0) - harmonic(weekday - 1, 7))


def seasonal_demand(days: DataFrame, base: float = 200.0, amplitude: float = 30.0,
                    noise: float = 0.85, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add month_scale, z and ``demand = max(0, (base + amp*sin(2*pi*t/365) + noise*z) * scale)``."""
    scale = month_scale(F.col("month"))
    z = keyed_normal(seed, "demand", F.col("t"))
    level = (F.lit(base) + harmonic(F.col("t"), 365, amplitude) + F.lit(noise) * F.col("z"))
    return (days.withColumns({"month_scale": scale, "z": z})
            .withColumn("demand", clamp_non_negative(level * F.col("month_scale"))))


def daily_order_plan(demand: DataFrame, seed: int = DEFAULT_SEED, weekday_amplitude: float = 0.3,
                     lines_base: float = 37.0, qty_base: float = 20.0) -> DataFrame:
    """Per day: orders ``round(demand)``, lines per order and quantity per line (half away from zero).

    ``n_lines = round((37 + sin(2*pi*t/365) + z2) * w)`` and
    ``quantity = round((20 + 2*cos(2*pi*t/365) + 0.5*z3) * w)``.
    """
    w = weekday_scale(F.col("weekday"), weekday_amplitude)
    z2 = keyed_normal(seed, "lines", F.col("t"))
    z3 = keyed_normal(seed, "qty", F.col("t"))
    n_lines = (F.lit(lines_base) + harmonic(F.col("t"), 365) + z2) * w
    quantity = (F.lit(qty_base) + harmonic(F.col("t"), 365, 2.0, fn=F.cos) + F.lit(0.5) * z3) * w
    return demand.select("day", "t",
                         F.round("demand").cast("bigint").alias("n_orders"),
                         F.round(n_lines).cast("bigint").alias("n_lines"),
                         F.round(quantity).cast("bigint").alias("quantity"))


def expand_orders(plan: DataFrame, start_id: int = DEFAULT_START_ID, with_position: bool = False) -> DataFrame:
    """One row per planned order; the k-th order overall (k from 1) has id ``start_id + 2k``.

    Days are taken in date order and a day with no orders emits nothing. The
    running count of earlier orders is a window over the day table (one row
    per calendar day, a few thousand rows for a decade); the orders are
    then expanded in chunks after a repartition, so large days spread out.
    With ``with_position`` each order also has its place in its day, from 0.
    """
    days = plan.where(F.col("n_orders") > 0).select("day", "n_orders")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("offset", F.coalesce(F.sum("n_orders").over(before), F.lit(0)))
    n_chunks = F.ceil(F.col("n_orders") / F.lit(ORDER_CHUNK)).cast("int")
    chunks = days.select("day", "n_orders", "offset",
                         F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk"))
    chunks = chunks.repartition("day", "chunk")
    first = F.col("chunk") * ORDER_CHUNK + 1
    last = F.least(F.col("n_orders"), (F.col("chunk") + 1) * ORDER_CHUNK)
    orders = chunks.select("day", "offset", F.explode(F.sequence(first, last)).alias("k"))
    return orders.select((F.lit(start_id) + F.lit(2) * (F.col("offset") + F.col("k")))
                         .cast("bigint").alias("order_id"),
                         F.col("day").alias("order_date"),
                         *([(F.col("k") - 1).cast("bigint").alias("position")] if with_position else []))


def _indexed(dim: DataFrame, key: str, bounded: bool) -> DataFrame:
    """Number the rows of a dimension 0..n-1 by key."""
    if bounded:
        # A dimension with a fixed upper size: one ordered window is cheap.
        w = Window.orderBy(key)
        return dim.select(key, (F.row_number().over(w) - 1).alias("idx"))
    return global_row_number(dim.select(key), [F.asc(key)], "idx", start=0)


def assign_customers_agents(orders: DataFrame, customers: DataFrame, agents: DataFrame,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Give each order a customer and an agent, uniform with replacement.

    Customer number ``floor(u('customer') * C)`` of the customers sorted by
    id, agent likewise. Customers grow with the business, so their numbering
    is distributed and the lookup is a shuffle join on the number, which the
    uniform draw spreads evenly.
    """
    cust = _indexed(customers.select("customer_id"), "customer_id", bounded=False)
    agent = _indexed(agents.select("agent_id"), "agent_id", bounded=True)
    n_cust = customers.agg(F.count(F.lit(1))).scalar()
    n_agent = agents.agg(F.count(F.lit(1))).scalar()
    drawn = orders.select(
        "order_id", "order_date",
        F.floor(keyed_uniform(seed, "customer", F.col("order_id")) * n_cust).alias("c_idx"),
        F.floor(keyed_uniform(seed, "agent", F.col("order_id")) * n_agent).alias("a_idx"))
    with_customer = drawn.join(cust.withColumnRenamed("idx", "c_idx"), "c_idx")
    agent_lookup = agent.withColumnRenamed("idx", "a_idx")
    return with_customer.join(agent_lookup, "a_idx").select(
        "order_id", "order_date", "customer_id", "agent_id")


def allocate_products(orders: DataFrame, plan: DataFrame, products: DataFrame,
                      seed: int = DEFAULT_SEED, with_date: bool = False) -> DataFrame:
    """Fill orders with products drawn without replacement from one pool per day.

    Per day the catalogue is ranked ``r = 0, 1, ...`` by the keyed draw
    ``u('product', day, product_id)`` (ties by id); the order at zero-based
    position ``j`` of the day receives the products with ``r div n_lines = j``.
    A day therefore has ``min(P, n_orders * n_lines)`` lines, no product twice,
    and every line carries the day's quantity. The pool of each day is the
    whole catalogue, whatever its size; with the usual plans every pooled
    product becomes a line.
    Orders that carry their ``position`` are not ranked again.
    With ``with_date`` the lines keep their order's date as ``order_date``.
    """
    days = plan.where((F.col("n_orders") > 0) & (F.col("n_lines") > 0)).select("day", "n_orders", "n_lines", "quantity")
    catalogue = products.select("product_id")
    # The days are few and small until each meets the whole catalogue, so the number of tasks is set by what they become.
    tasks = math.ceil(days.count() * catalogue.count() / POOLED_PER_TASK)
    days = days.repartition(max(plan.sparkSession.sparkContext.defaultParallelism, tasks), "day")
    # The ids alone go to every task; so a day's pool is made where it is ranked.
    pool = days.crossJoin(F.broadcast(catalogue))
    u = keyed_uniform(seed, "product", F.col("day"), F.col("product_id"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(u, F.col("product_id"))) - 1
    ranked = (pool.withColumn("r", rank)
              .where(F.col("r") < F.col("n_orders") * F.col("n_lines"))
              .select(F.col("day"), F.floor(F.col("r") / F.col("n_lines")).cast("bigint").alias("j"),
                      "product_id", "quantity"))
    position = (F.col("position") if "position" in orders.columns else
                F.row_number().over(Window.partitionBy("order_date").orderBy("order_id")) - 1)
    placed = orders.select("order_id", F.col("order_date").alias("day"),
                           position.cast("bigint").alias("j"))
    lines = placed.join(ranked, ["day", "j"])
    extra = [F.col("day").alias("order_date")] if with_date else []
    return lines.select("order_id", "product_id", F.col("quantity").cast("bigint"), *extra)


def line_timestamps(pairs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A keyed time on the order date: hour 1-11, minute and second 1-59.

    Input: order_id, product_id, order_date and any other columns; adds ``added_at``.
    """
    keys = (F.col("order_id"), F.col("product_id"))
    hour = F.lit(1) + F.floor(F.lit(11) * keyed_uniform(seed, "hour", *keys))
    minute = F.lit(1) + F.floor(F.lit(59) * keyed_uniform(seed, "minute", *keys))
    second = F.lit(1) + F.floor(F.lit(59) * keyed_uniform(seed, "second", *keys))
    added = compose_timestamp("order_date", hour, minute, second)
    return pairs.withColumn("added_at", added)


def classification_cases(case_ids: DataFrame, classes: int = 5, features: int = 10,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Ten keyed uniform features per case id and ``target = case_id mod classes``."""
    cols = [keyed_uniform(seed, f"col_{i:02d}", F.col("case_id")).alias(f"col_{i:02d}")
            for i in range(1, features + 1)]
    return case_ids.select("case_id", *cols,
                           F.pmod(F.col("case_id"), F.lit(classes)).cast("int").alias("target"))


def keyed_draws(ids: DataFrame, key: str = "order_id", seed: int = DEFAULT_SEED,
                tag: str = "order") -> DataFrame:
    """Per id: the keyed hash ``h``, its uniform draw and a Box-Muller normal draw."""
    return ids.select(key, keyed_hash(seed, tag, F.col(key)).alias("h"),
                      keyed_uniform(seed, tag, F.col(key)).alias("uniform"),
                      keyed_normal(seed, tag, F.col(key)).alias("normal"))


__all__ = ["DEFAULT_SEED", "DEFAULT_START_ID", "allocate_products", "assign_customers_agents",
           "calendar_spine", "calendar_spine_for_years", "classification_cases",
           "daily_order_plan", "expand_orders", "keyed_draws", "line_timestamps", "month_scale",
           "seasonal_demand", "weekday_scale"]
