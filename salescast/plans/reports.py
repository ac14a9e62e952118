"""Report jobs for management: revenue, baskets, retention and the parts of the daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import reports
from salescast.plans.daily import sales_series
from salescast.sources.tables import scan_table

_ORDERS = """orders AS (
    SELECT order_id, min(order_date) AS order_date, max(agent_id) AS agent_id, min(customer_id) AS customer_id
    FROM order_headers GROUP BY order_id HAVING min(order_date) IS NOT NULL)"""

MONTHLY_REVENUE_REPORT_SQL = f"""
WITH {_ORDERS},
catalogue AS (
    SELECT product_id, list_price,
           nullif(lower(trim(regexp_replace(category, '\\s+', ' ', 'g'))), '') AS category FROM products),
facts AS (
    SELECT strftime(o.order_date, '%Y-%m') AS year_month, o.order_id, a.team, c.category, l.quantity, l.quantity * c.list_price AS revenue
    FROM orders o JOIN order_lines l USING (order_id) LEFT JOIN agents a USING (agent_id) LEFT JOIN catalogue c USING (product_id))
SELECT year_month, CASE WHEN grouping(team) = 0 AND grouping(category) = 0 THEN 'team_category' WHEN grouping(team) = 0 THEN 'team'
                        WHEN grouping(category) = 0 THEN 'category' ELSE 'month' END AS level,
       team, category, count(DISTINCT order_id) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM facts GROUP BY GROUPING SETS ((year_month, team, category), (year_month, team), (year_month, category), (year_month))"""


def monthly_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, quantity and list-price revenue by sales team and product category, with subtotals."""
    return reports.monthly_revenue(
        scan_table(spark, data_dir, "order_headers", ["order_id", "order_date", "agent_id", "customer_id"]),
        scan_table(spark, data_dir, "order_lines", ["order_id", "product_id", "quantity"]),
        scan_table(spark, data_dir, "agents", ["agent_id", "team"]),
        scan_table(spark, data_dir, "products", ["product_id", "category", "list_price"]))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_lines),
single AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, other_product_id) AS rank FROM pairs)
SELECT r.product_id, CAST(r.rank AS INT) AS rank, other_product_id, shared_orders, shared_orders / s.orders AS share,
       shared_orders / s.orders / (o.orders / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM ranked r JOIN single s ON s.product_id = r.product_id JOIN single o ON o.product_id = r.other_product_id WHERE r.rank <= 10"""


def products_bought_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each product the ``k`` products most often on the same order, for bundles and showroom layout."""
    return reports.bought_together(scan_table(spark, data_dir, "order_lines", ["order_id", "product_id"]), k)


CUSTOMER_RETENTION_SQL = f"""
WITH {_ORDERS},
active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM orders),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(datediff('month', cohort, month) AS INT) AS months_since,
       count(*) AS customers, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS share
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month order again in later months."""
    return reports.customer_retention(
        scan_table(spark, data_dir, "order_headers", ["order_id", "order_date", "agent_id", "customer_id"]))


SALES_DECOMPOSITION_SQL = f"""
WITH {_ORDERS},
days AS (
    SELECT order_date AS sale_date, CAST(sum(quantity) AS BIGINT) AS quantity FROM orders JOIN order_lines USING (order_id)
    GROUP BY order_date HAVING sum(quantity) IS NOT NULL),
trends AS (
    SELECT *, CASE WHEN sale_date - 182 >= min(sale_date) OVER () AND sale_date + 182 <= max(sale_date) OVER ()
                   THEN avg(quantity) OVER (ORDER BY sale_date RANGE BETWEEN INTERVAL 182 DAYS PRECEDING AND INTERVAL 182 DAYS FOLLOWING)
              END AS trend FROM days),
months AS (SELECT *, avg(quantity - trend) OVER (PARTITION BY month(sale_date)) AS month_effect FROM trends),
weekdays AS (
    SELECT *, avg(quantity - trend - month_effect) OVER (PARTITION BY isodow(sale_date)) AS weekday_effect FROM months)
SELECT sale_date, quantity, trend, month_effect, weekday_effect, quantity - trend - month_effect - weekday_effect AS error FROM weekdays"""


def sales_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the daily series into trend, yearly season, weekly season and error, to see what a forecast can learn."""
    return reports.decomposed(sales_series(spark, data_dir))
