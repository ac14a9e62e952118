"""Generation jobs: the calendar, demand and order plan behind generated sales, and the run itself.

The order-data jobs derive their span of years and their order and line
keys from the stored tables, so their work grows with the data they model.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions import weekday_number
from salescast.operators import generate as gen
from salescast.operators.orders import dated_orders, order_tasks
from salescast.session import shared_dir
from salescast.sources import store
from salescast.sources.tables import scan_table

SEED = gen.DEFAULT_SEED
START_ID = gen.DEFAULT_START_ID


def _years(spark: SparkSession, data_dir: str, first_year: int | None, last_year: int | None) -> DataFrame:
    headers = scan_table(spark, data_dir, "order_headers", ["order_date"])
    span = headers.where(F.col("order_date").isNotNull()).agg(
        F.min(F.year("order_date")).alias("lo"), F.max(F.year("order_date")).alias("hi"))
    return span.select(
        (F.lit(first_year) if first_year is not None else F.col("lo")).alias("first_year"),
        (F.lit(last_year) if last_year is not None else F.col("hi")).alias("last_year"))


# md5-keyed uniform and Box-Muller normal draws in DuckDB.
_U = "((('0x' || substr(md5({key}), 1, 8))::BIGINT + 0.5) / 4294967296.0)"
_Z = ("(sqrt(-2 * ln(" + _U.format(key="'{seed}:{tag}_a:' || {k}") + ")) * cos(2 * pi() * "
      + _U.format(key="'{seed}:{tag}_b:' || {k}") + "))")

_SPINE_CTE = """
WITH span AS (
    SELECT min(year(order_date)) AS lo, max(year(order_date)) AS hi
    FROM order_headers WHERE order_date IS NOT NULL),
spine AS (
    SELECT CAST(d AS DATE) AS day, CAST(CAST(d AS DATE) - make_date(lo, 1, 1) AS INT) AS t,
           CAST(month(d) AS INT) AS month, CAST(year(d) AS INT) AS year,
           CAST(isodow(d) AS INT) AS weekday
    FROM span, range(make_date(lo, 1, 1), make_date(hi, 12, 31) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r(d))
"""

CALENDAR_SPINE_SQL = _SPINE_CTE + "SELECT day, t, month, year, weekday FROM spine"


def calendar_spine(spark: SparkSession, data_dir: str, first_year: int | None = None,
                   last_year: int | None = None) -> DataFrame:
    """One row per day of the span (default: the years of the order dates), with t, month, year."""
    return gen.calendar_spine(_years(spark, data_dir, first_year, last_year))


_DEMAND_CTE = _SPINE_CTE + """,
demand AS (
    SELECT day, t, month, weekday,
           CASE WHEN month < 7 THEN 1 + 0.06::DOUBLE * (month - 1) ELSE 1.3::DOUBLE - 0.06::DOUBLE * (month - 7) END AS month_scale,
           """ + _Z.format(seed=SEED, tag="demand", k="t") + """ AS z
    FROM spine),
curve AS (
    SELECT *, greatest(0, (200 + 30 * sin(2 * pi() * t / 365) + 0.85 * z) * month_scale) AS demand
    FROM demand)
"""

SEASONAL_DEMAND_CURVE_SQL = _DEMAND_CTE + "SELECT day, t, month_scale, z, demand FROM curve"


def seasonal_demand_curve(spark: SparkSession, data_dir: str, base: float = 200.0,
                          amplitude: float = 30.0, noise: float = 0.85, seed: int = SEED) -> DataFrame:
    """Daily demand: yearly sine, month scale and keyed Gaussian noise, floored at zero."""
    days = calendar_spine(spark, data_dir)
    return gen.seasonal_demand(days, base, amplitude, noise, seed).select(
        "day", "t", "month_scale", "z", "demand")


WEEKDAY_SCALE_SQL = """
SELECT DISTINCT CAST(isodow(order_date) AS INT) AS weekday,
       1 + 0.3 * (1 - sin(2 * pi() * (isodow(order_date) - 1) / 7)) AS scale
FROM order_headers WHERE order_date IS NOT NULL"""


def weekday_scale(spark: SparkSession, data_dir: str, amplitude: float = 0.3) -> DataFrame:
    """The weekday multiplier for each ISO weekday present among the order dates."""
    headers = scan_table(spark, data_dir, "order_headers", ["order_date"])
    days = (headers.where(F.col("order_date").isNotNull())
            .groupBy(weekday_number("order_date", "iso").alias("weekday")).agg(F.count(F.lit(1))))
    return days.select("weekday", gen.weekday_scale(F.col("weekday"), amplitude).alias("scale"))


_PLAN_CTE = _DEMAND_CTE + """,
plan AS (
    SELECT day, t, CAST(round(demand) AS BIGINT) AS n_orders,
           CAST(round((37 + sin(2 * pi() * t / 365) + """ + _Z.format(seed=SEED, tag="lines", k="t") + """)
                      * (1 + 0.3 * (1 - sin(2 * pi() * (weekday - 1) / 7)))) AS BIGINT) AS n_lines,
           CAST(round((20 + 2 * cos(2 * pi() * t / 365) + 0.5 * """ + _Z.format(seed=SEED, tag="qty", k="t") + """)
                      * (1 + 0.3 * (1 - sin(2 * pi() * (weekday - 1) / 7)))) AS BIGINT) AS quantity
    FROM curve)
"""

DAILY_ORDER_PLAN_SQL = _PLAN_CTE + "SELECT day, n_orders, n_lines, quantity FROM plan"


def _plan(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    days = calendar_spine(spark, data_dir)
    demand = gen.seasonal_demand(days, seed=seed)
    return gen.daily_order_plan(demand.select("day", "t", "weekday", "demand"), seed)


def daily_order_plan(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per day of the order span: orders, lines per order and quantity per line."""
    return _plan(spark, data_dir, seed).select("day", "n_orders", "n_lines", "quantity")


_ORDERS_CTE = _PLAN_CTE + """,
numbered AS (
    SELECT day, n_orders,
           coalesce(sum(n_orders) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offs
    FROM plan WHERE n_orders > 0),
gen_orders AS (
    SELECT CAST(""" + str(START_ID) + """ + 2 * (offs + k) AS BIGINT) AS order_id, day AS order_date
    FROM numbered, range(1, n_orders + 1) AS r(k))
"""

EXPAND_ORDERS_SQL = _ORDERS_CTE + "SELECT order_id, order_date FROM gen_orders"


def _orders(spark: SparkSession, data_dir: str, start_id: int, seed: int) -> tuple[DataFrame, DataFrame]:
    plan = _plan(spark, data_dir, seed)
    return gen.expand_orders(plan, start_id, with_position=True), plan


def expand_orders(spark: SparkSession, data_dir: str, start_id: int = START_ID,
                  seed: int = SEED) -> DataFrame:
    """Order rows of the daily plan with ids ``start_id + 2k`` in day order."""
    return _orders(spark, data_dir, start_id, seed)[0].drop("position")


ASSIGN_CUSTOMERS_AGENTS_SQL = _ORDERS_CTE + """,
c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS idx FROM customers),
a AS (SELECT agent_id, row_number() OVER (ORDER BY agent_id) - 1 AS idx FROM agents),
drawn AS (
    SELECT order_id, order_date,
           CAST(floor(""" + _U.format(key=f"'{SEED}:customer:' || order_id") + """ * (SELECT count(*) FROM customers)) AS BIGINT) AS c_idx,
           CAST(floor(""" + _U.format(key=f"'{SEED}:agent:' || order_id") + """ * (SELECT count(*) FROM agents)) AS BIGINT) AS a_idx
    FROM gen_orders)
SELECT o.order_id, o.order_date, c.customer_id, a.agent_id
FROM drawn o JOIN c ON c.idx = o.c_idx JOIN a ON a.idx = o.a_idx"""


def assign_customers_agents(spark: SparkSession, data_dir: str, start_id: int = START_ID,
                            seed: int = SEED) -> DataFrame:
    """Generated orders with a customer and an agent drawn uniformly from the dimension tables."""
    orders, _ = _orders(spark, data_dir, start_id, seed)
    customers = scan_table(spark, data_dir, "customers", ["customer_id"])
    agents = scan_table(spark, data_dir, "agents", ["agent_id"])
    return gen.assign_customers_agents(orders, customers, agents, seed)


ALLOCATE_PRODUCTS_SQL = _ORDERS_CTE + """,
pool AS (
    SELECT p.day, p.n_orders, p.n_lines, p.quantity, pr.product_id,
           row_number() OVER (PARTITION BY p.day ORDER BY """ + _U.format(
    key=f"'{SEED}:product:' || strftime(p.day, '%Y-%m-%d') || ':' || pr.product_id") + """, pr.product_id) - 1 AS r
    FROM plan p, products pr WHERE p.n_orders > 0 AND p.n_lines > 0),
picked AS (SELECT day, r // n_lines AS j, product_id, quantity FROM pool WHERE r < n_orders * n_lines),
placed AS (SELECT order_id, order_date AS day, row_number() OVER (PARTITION BY order_date ORDER BY order_id) - 1 AS j FROM gen_orders)
SELECT o.order_id, k.product_id, k.quantity FROM placed o JOIN picked k ON k.day = o.day AND k.j = o.j"""


def allocate_products(spark: SparkSession, data_dir: str, start_id: int = START_ID,
                      seed: int = SEED) -> DataFrame:
    """Lines of the generated orders: products without replacement from one pool per day."""
    orders, plan = _orders(spark, data_dir, start_id, seed)
    products = scan_table(spark, data_dir, "products", ["product_id"])
    return gen.allocate_products(orders, plan, products, seed)


LINE_TIMESTAMPS_SQL = f"""
WITH orders AS (
    SELECT order_id, min(order_date) AS order_date FROM order_headers
    GROUP BY order_id HAVING min(order_date) IS NOT NULL),
pairs AS (
    SELECT DISTINCT l.order_id, l.product_id, o.order_date
    FROM order_lines l JOIN orders o ON o.order_id = l.order_id)
SELECT order_id, product_id,
       make_timestamp(year(order_date), month(order_date), day(order_date),
                      CAST(1 + floor(11 * {_U.format(key=f"'{SEED}:hour:' || order_id || ':' || product_id")}) AS BIGINT),
                      CAST(1 + floor(59 * {_U.format(key=f"'{SEED}:minute:' || order_id || ':' || product_id")}) AS BIGINT),
                      CAST(1 + floor(59 * {_U.format(key=f"'{SEED}:second:' || order_id || ':' || product_id")}) AS DOUBLE)) AS added_at
FROM pairs"""


def line_timestamps(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """A keyed time of day on the order date for every distinct (order, product) of the lines."""
    headers = scan_table(spark, data_dir, "order_headers", ["order_id", "order_date"])
    lines = scan_table(spark, data_dir, "order_lines", ["order_id", "product_id"])
    # Partitioning the pairs on the order serves both the de-duplication and the join.
    tasks = order_tasks(lines)
    pairs = lines.repartition(tasks, "order_id").distinct().join(dated_orders(headers.repartition(tasks, "order_id")), "order_id")
    return gen.line_timestamps(pairs, seed).select("order_id", "product_id", "added_at")


CLASSIFICATION_CASES_SQL = "SELECT case_id, " + ", ".join(
    _U.format(key=f"'{SEED}:col_{i:02d}:' || case_id") + f" AS col_{i:02d}" for i in range(1, 11)
) + ", CAST(case_id % 5 AS INT) AS target FROM class_cases"


def classification_cases(spark: SparkSession, data_dir: str, classes: int = 5,
                         seed: int = SEED) -> DataFrame:
    """Stand-in cases on the case ids of class_cases: ten keyed uniform features, target id mod classes."""
    ids = scan_table(spark, data_dir, "class_cases", ["case_id"])
    return gen.classification_cases(ids, classes, 10, seed)


KEYED_DRAWS_SQL = f"""
SELECT DISTINCT order_id,
       ('0x' || substr(md5('{SEED}:order:' || order_id), 1, 8))::BIGINT AS h,
       {_U.format(key=f"'{SEED}:order:' || order_id")} AS uniform,
       {_Z.format(seed=SEED, tag='order', k='order_id')} AS normal
FROM order_headers"""


def keyed_draws(spark: SparkSession, data_dir: str, seed: int = SEED, tag: str = "order") -> DataFrame:
    """Reproducible uniform and normal draws per distinct order id."""
    ids = scan_table(spark, data_dir, "order_headers", ["order_id"]).distinct()
    return gen.keyed_draws(ids, "order_id", seed, tag)


def sales_generation_run(spark: SparkSession, data_dir: str, first_year: int = 2020,
                         last_year: int = 2024, start_id: int = START_ID, seed: int = SEED,
                         target: str | None = None) -> DataFrame:
    """Generate seasonal orders and order lines and replace the generated tables.

    Orders draw customers and agents from the stored dimensions; lines draw
    products from the catalogue. Both tables are committed together as a new
    version under ``target``. Returns the stored row count per table.
    """
    root = target or posixpath.join(shared_dir(spark), "salescast", "warehouse", "generated_sales")
    days = gen.calendar_spine_for_years(spark, first_year, last_year)
    plan = gen.daily_order_plan(gen.seasonal_demand(days, seed=seed), seed)
    orders = gen.expand_orders(plan, start_id, with_position=True)
    customers = scan_table(spark, data_dir, "customers", ["customer_id"])
    agents = scan_table(spark, data_dir, "agents", ["agent_id"])
    products = scan_table(spark, data_dir, "products", ["product_id"])
    headers = gen.assign_customers_agents(orders, customers, agents, seed)
    lines = gen.allocate_products(orders, plan, products, seed, with_date=True)
    order_lines = gen.line_timestamps(lines, seed).select("product_id", "order_id", "quantity", "added_at")
    return store.reload_tables(spark, root, {"order_headers": headers, "order_lines": order_lines})
