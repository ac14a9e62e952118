"""Sales breakdowns by product, category, agent, customer and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import sales, sketches
from salescast.sources.tables import scan_table

_ORDERS_CTE = """
WITH orders AS (
    SELECT order_id, min(order_date) AS order_date
    FROM order_headers GROUP BY order_id HAVING min(order_date) IS NOT NULL),
lines AS (
    SELECT l.*, o.order_date AS sale_date FROM order_lines l JOIN orders o ON o.order_id = l.order_id)
"""


def _headers(spark, data_dir, cols=("order_id", "order_date")):
    return scan_table(spark, data_dir, "order_headers", list(cols))


def _lines(spark, data_dir, cols=("order_id", "product_id", "quantity")):
    return scan_table(spark, data_dir, "order_lines", list(cols))


PRODUCT_DAILY_SALES_SQL = _ORDERS_CTE + """
SELECT product_id, sale_date, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(count(*) AS BIGINT) AS lines
FROM lines GROUP BY product_id, sale_date"""


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quantity and line rows per product."""
    return sales.product_daily_sales(_headers(spark, data_dir), _lines(spark, data_dir))


_CLEAN = "nullif(lower(regexp_replace(trim({c}, ' \t\n\r'), '\\s+', ' ', 'g')), '')"

CATEGORY_DAILY_SALES_SQL = _ORDERS_CTE + """
SELECT """ + _CLEAN.format(c="p.category") + """ AS category, l.sale_date,
       CAST(sum(l.quantity) AS BIGINT) AS quantity
FROM lines l LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY 1, 2"""


def category_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quantity per furniture category, category names cleaned of case and spacing noise."""
    products = scan_table(spark, data_dir, "products", ["product_id", "category"])
    return sales.category_daily_sales(_headers(spark, data_dir), _lines(spark, data_dir), products)


AGENT_MONTHLY_SALES_SQL = """
WITH orders AS (
    SELECT order_id, min(order_date) AS order_date, max(agent_id) AS agent_id
    FROM order_headers GROUP BY order_id HAVING min(order_date) IS NOT NULL),
per_order AS (
    SELECT order_id, count(*) AS n_lines, sum(quantity) AS quantity FROM order_lines GROUP BY order_id)
SELECT o.agent_id, strftime(o.order_date, '%Y-%m') AS year_month, a.team,
       CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(p.n_lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(p.quantity), 0) AS BIGINT) AS quantity
FROM orders o LEFT JOIN per_order p ON p.order_id = o.order_id
LEFT JOIN agents a ON a.agent_id = o.agent_id
GROUP BY o.agent_id, year_month, a.team"""


def agent_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, line rows and quantity per sales agent and month, with the agent's team."""
    headers = _headers(spark, data_dir, ("order_id", "order_date", "agent_id", "customer_id"))
    agents = scan_table(spark, data_dir, "agents", ["agent_id", "team"])
    return sales.agent_monthly_sales(headers, _lines(spark, data_dir), agents)


CUSTOMER_PURCHASE_SUMMARY_SQL = """
WITH orders AS (
    SELECT order_id, min(order_date) AS order_date, min(customer_id) AS customer_id
    FROM order_headers GROUP BY order_id),
per_order AS (
    SELECT order_id, sum(quantity) AS quantity FROM order_lines GROUP BY order_id),
summary AS (
    SELECT o.customer_id, CAST(count(*) AS BIGINT) AS orders,
           CAST(coalesce(sum(p.quantity), 0) AS BIGINT) AS quantity,
           min(o.order_date) AS first_day, max(o.order_date) AS last_day
    FROM orders o LEFT JOIN per_order p ON p.order_id = o.order_id GROUP BY o.customer_id)
SELECT s.customer_id, c.customer_id IS NOT NULL AS known,
       """ + _CLEAN.format(c="c.city") + """ AS city,
       s.orders, s.quantity, s.first_day, s.last_day
FROM summary s LEFT JOIN customers c ON c.customer_id = s.customer_id"""


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, quantity, first and last purchase day and the cleaned city."""
    headers = _headers(spark, data_dir, ("order_id", "order_date", "agent_id", "customer_id"))
    customers = scan_table(spark, data_dir, "customers", ["customer_id", "city"])
    return sales.customer_purchase_summary(headers, _lines(spark, data_dir), customers)


TOP_PRODUCTS_PER_MONTH_SQL = _ORDERS_CTE + """,
monthly AS (
    SELECT strftime(sale_date, '%Y-%m') AS year_month, product_id,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
    FROM lines GROUP BY 1, 2),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year_month ORDER BY quantity DESC, product_id) AS INT) AS rank
    FROM monthly)
SELECT year_month, rank, product_id, quantity FROM ranked WHERE rank <= 10"""


def top_products_per_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of each month by quantity."""
    return sales.top_products_per_month(_headers(spark, data_dir), _lines(spark, data_dir), k)


ORDER_SIZE_DISTRIBUTION_SQL = """
WITH orders AS (
    SELECT order_id, min(order_date) AS order_date
    FROM order_headers GROUP BY order_id HAVING min(order_date) IS NOT NULL),
sizes AS (
    SELECT o.order_id, o.order_date, count(l.order_id) AS n
    FROM orders o LEFT JOIN order_lines l ON l.order_id = o.order_id GROUP BY o.order_id, o.order_date)
SELECT CAST(year(order_date) AS INT) AS year, CAST(n AS BIGINT) AS lines_per_order,
       CAST(count(*) AS BIGINT) AS orders
FROM sizes GROUP BY 1, 2"""


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders have each number of line rows, per year."""
    return sales.order_size_distribution(_headers(spark, data_dir), _lines(spark, data_dir, ("order_id", "quantity")))


HOT_KEY_DAILY_SHARE_SQL = _ORDERS_CTE + """,
per_product AS (SELECT sale_date, product_id, count(*) AS n FROM lines GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sale_date ORDER BY n DESC, product_id) AS r,
           sum(n) OVER (PARTITION BY sale_date) AS total
    FROM per_product)
SELECT sale_date, product_id, CAST(n AS BIGINT) AS lines, n / total::DOUBLE AS share
FROM ranked WHERE r = 1"""


def hot_key_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the product with the most line rows and its share of the day's rows."""
    return sales.hot_key_daily_share(_headers(spark, data_dir), _lines(spark, data_dir, ("order_id", "product_id")))


def approx_distinct_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month (HyperLogLog++, 1 % standard error)."""
    headers = _headers(spark, data_dir, ("order_id", "order_date", "customer_id"))
    return sketches.approx_distinct_customers_per_month(headers)


def approx_top_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all order lines, with their line counts."""
    return sketches.heavy_hitter_products(_lines(spark, data_dir, ("product_id",)), share)
