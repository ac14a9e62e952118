"""Jobs on the daily sales series: roll-up, reports, features, split and export."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import features as feat
from salescast.operators import metrics, sales, sketches
from salescast.operators.orders import daily_order_stats
from salescast.session import shared_dir
from salescast.sources import store
from salescast.sources.csv import export_csv, read_text_csv
from salescast.sources.tables import scan_table

DEFAULT_CUTOFF = "2024-01-01"


def _orders_and_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    headers = scan_table(spark, data_dir, "order_headers", ["order_id", "order_date"])
    lines = scan_table(spark, data_dir, "order_lines", ["order_id", "quantity"])
    return headers, lines


def sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sales series (sale_date, quantity) of a data folder, unsorted."""
    headers, lines = _orders_and_lines(spark, data_dir)
    return (daily_order_stats(headers, lines).where(F.col("n_lines") > 0)
            .select("sale_date", "quantity"))


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or posixpath.join(shared_dir(spark), "salescast", "warehouse")


_SERIES_CTE = """
WITH orders AS (
    SELECT order_id, min(order_date) AS order_date
    FROM order_headers GROUP BY order_id HAVING min(order_date) IS NOT NULL),
series AS (
    SELECT o.order_date AS sale_date, CAST(sum(l.quantity) AS BIGINT) AS quantity
    FROM orders o JOIN order_lines l ON l.order_id = o.order_id
    GROUP BY o.order_date)
"""

DAILY_SALES_ROLLUP_SQL = _SERIES_CTE + "SELECT sale_date, quantity FROM series ORDER BY sale_date"


def daily_sales_rollup(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Roll orders and lines up into the daily sales series and store it as a table.

    The table at ``<warehouse>/daily_sales`` is replaced on every run, so a
    rerun never accumulates rows. Returns the stored series in date order.
    """
    headers, lines = _orders_and_lines(spark, data_dir)
    target = posixpath.join(_warehouse(spark, warehouse), "daily_sales")
    stored = store.materialize(sales.daily_sales(headers, lines), target)
    return stored.orderBy("sale_date")


DAILY_SALES_PREVIEW_SQL = _SERIES_CTE + "SELECT sale_date, quantity FROM series ORDER BY sale_date LIMIT 5"


def daily_sales_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` days of the daily sales series in date order."""
    return sales.daily_sales_preview(sales_series(spark, data_dir), n)


def export_daily_sales_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the daily series as CSV text (header, ISO dates) and return the export read back.

    The series has one row per calendar day, so it is written as a single
    file with one header line; an earlier export at ``path`` is replaced. The
    rows read back are stored, so they outlast a later export.
    """
    target = path or posixpath.join(_warehouse(spark, None), "exports", "daily_sales_csv")
    series = sales_series(spark, data_dir).select(
        F.date_format("sale_date", "yyyy-MM-dd").alias("sale_date"),
        F.col("quantity").cast("string").alias("quantity"))
    export_csv(series, target, order_by=["sale_date"], single_file=True)
    exported = read_text_csv(spark, target, ["sale_date", "quantity"])
    return store.materialize(exported, posixpath.join(_warehouse(spark, None), "daily_sales_csv_read_back")).orderBy("sale_date")


EXPORT_DAILY_SALES_CSV_SQL = _SERIES_CTE + """
SELECT strftime(sale_date, '%Y-%m-%d') AS sale_date, coalesce(CAST(quantity AS VARCHAR), '') AS quantity
FROM series ORDER BY sale_date"""

TRAIN_TEST_SPLIT_SQL = _SERIES_CTE + """
SELECT sale_date, quantity,
       CASE WHEN sale_date < DATE '2024-01-01' THEN 'train' ELSE 'test' END AS split
FROM series"""


def train_test_split(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                     view_prefix: str = "sales") -> DataFrame:
    """Label each series day 'train' (before ``cutoff``) or 'test' (on or after it).

    The two sets are also exposed as the views ``<prefix>_train`` and ``<prefix>_test``.
    """
    series = sales_series(spark, data_dir)
    train, test = feat.time_split(series, "sale_date", cutoff)
    store.register_view(train, f"{view_prefix}_train")
    store.register_view(test, f"{view_prefix}_test")
    return series.withColumn("split", feat.split_label("sale_date", cutoff))


CALENDAR_FEATURES_SQL = _SERIES_CTE + """
SELECT sale_date, quantity, CAST(isodow(sale_date) AS INT) AS weekday,
       CAST(quarter(sale_date) AS INT) AS quarter, CAST(month(sale_date) AS INT) AS month,
       CAST(year(sale_date) AS INT) AS year
FROM series"""


def calendar_features(spark: SparkSession, data_dir: str, convention: str = "iso") -> DataFrame:
    """The daily series with weekday by ``convention`` (``iso``, ``sunday1`` or ``monday0``), quarter, month, year."""
    return feat.calendar_features(sales_series(spark, data_dir), "sale_date", convention)


CYCLICAL_ENCODE_SQL = _SERIES_CTE + """
SELECT sale_date, quantity,
       sin(2 * pi() * dayofyear(sale_date) / 365) AS doy_sin,
       cos(2 * pi() * dayofyear(sale_date) / 365) AS doy_cos,
       sin(2 * pi() * isodow(sale_date) / 7) AS wd_sin,
       cos(2 * pi() * isodow(sale_date) / 7) AS wd_cos
FROM series"""


def cyclical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine/cosine pairs of day of year (period 365) and ISO weekday (period 7)."""
    series = sales_series(spark, data_dir)
    out = feat.cyclical_encode(series, F.dayofyear("sale_date"), 365, "doy")
    out = feat.cyclical_encode(out, F.weekday("sale_date") + 1, 7, "wd")
    return out.select("sale_date", "quantity", "doy_sin", "doy_cos", "wd_sin", "wd_cos")


TRAINING_TARGET_SUMMARY_SQL = _SERIES_CTE + """
SELECT CAST(count(*) AS BIGINT) AS n_days, avg(quantity) AS mean_quantity,
       stddev_samp(quantity) AS std_quantity
FROM series WHERE sale_date < DATE '2024-01-01' AND quantity IS NOT NULL"""


def training_target_summary(spark: SparkSession, data_dir: str,
                            cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Count, mean and sample standard deviation of the training days' quantity."""
    train, _ = feat.time_split(sales_series(spark, data_dir), "sale_date", cutoff)
    return metrics.target_summary(train)


LABELLED_SERIES_WEEKDAY_BASELINE_SQL = _SERIES_CTE + """,
baseline AS (
    SELECT isodow(sale_date) AS wd, avg(quantity) AS b FROM series
    WHERE sale_date < DATE '2024-01-01' AND quantity IS NOT NULL GROUP BY 1)
SELECT s.sale_date, s.quantity,
       CASE WHEN s.sale_date < DATE '2024-01-01' THEN 'train' ELSE 'test' END AS split,
       CASE WHEN s.sale_date >= DATE '2024-01-01' THEN b.b END AS prediction
FROM series s LEFT JOIN baseline b ON b.wd = isodow(s.sale_date)"""


def labelled_series_weekday_baseline(spark: SparkSession, data_dir: str,
                                     cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Series labelled train/test with the training weekday mean as the test-day forecast."""
    return feat.weekday_baseline(sales_series(spark, data_dir), cutoff)


_DAY_STATS_CTE = """
WITH orders AS (
    SELECT order_id, min(order_date) AS order_date
    FROM order_headers GROUP BY order_id HAVING min(order_date) IS NOT NULL),
per_order AS (
    SELECT order_id, count(*) AS n_lines, sum(quantity) AS quantity
    FROM order_lines GROUP BY order_id),
days AS (
    SELECT o.order_date AS sale_date, count(*) AS n_orders,
           coalesce(sum(p.n_lines), 0) AS n_lines, sum(p.quantity) AS quantity
    FROM orders o LEFT JOIN per_order p ON p.order_id = o.order_id
    GROUP BY o.order_date),
counted AS (
    SELECT sale_date, strftime(sale_date, '%Y-%m') AS year_month, isodow(sale_date) AS weekday,
           CAST(n_orders AS HUGEINT) AS n_orders, CAST(quantity AS HUGEINT) AS quantity
    FROM days WHERE n_lines > 0 AND quantity IS NOT NULL)
"""

# Exact half-away-from-zero rounding of num/den to two decimals in integers.
_ROUND_2DP = "CAST(sign({n}) * ((200 * abs({n}) + {d}) // (2 * {d})) AS DOUBLE) / 100"

WEEKDAY_MONTH_PIVOT_REPORT_SQL = _DAY_STATS_CTE + """,
cells AS (
    SELECT year_month, weekday, """ + _ROUND_2DP.format(n="sum(quantity * n_orders)", d="sum(n_orders)") + """ AS v
    FROM counted GROUP BY year_month, weekday)
SELECT year_month,
       max(v) FILTER (WHERE weekday = 1) AS mon, max(v) FILTER (WHERE weekday = 2) AS tue,
       max(v) FILTER (WHERE weekday = 3) AS wed, max(v) FILTER (WHERE weekday = 4) AS thu,
       max(v) FILTER (WHERE weekday = 5) AS fri, max(v) FILTER (WHERE weekday = 6) AS sat,
       max(v) FILTER (WHERE weekday = 7) AS sun
FROM cells GROUP BY year_month"""


def weekday_month_pivot_report(spark: SparkSession, data_dir: str,
                               warehouse: str | None = None) -> DataFrame:
    """Order-weighted mean daily sales per month and ISO weekday, stored as a table.

    A day's total counts once per order of that day, orders without lines
    included. The table at ``<warehouse>/weekday_month_pivot`` is emptied
    and refilled on every run.
    """
    headers, lines = _orders_and_lines(spark, data_dir)
    target = posixpath.join(_warehouse(spark, warehouse), "weekday_month_pivot")
    return store.materialize(sales.weekday_month_pivot(headers, lines, weighted=True), target)


WEEKDAY_MONTH_PLAIN_AVG_SQL = _DAY_STATS_CTE + """
SELECT year_month, CAST(weekday AS INT) AS weekday, CAST(count(*) AS BIGINT) AS days,
       """ + _ROUND_2DP.format(n="sum(quantity)", d="count(*)") + """ AS mean_quantity
FROM counted GROUP BY year_month, weekday"""


def weekday_month_plain_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean day total per month and ISO weekday, long form."""
    headers, lines = _orders_and_lines(spark, data_dir)
    return sales.weekday_month_avg(sales.counted_days(headers, lines), weighted=False)


MONTHLY_SALES_YOY_SQL = _SERIES_CTE + """,
monthly AS (
    SELECT date_trunc('month', sale_date) AS m, CAST(sum(quantity) AS BIGINT) AS quantity
    FROM series GROUP BY 1)
SELECT strftime(a.m, '%Y-%m') AS year_month, a.quantity, b.quantity AS prior_quantity,
       CASE WHEN b.quantity <> 0 THEN (a.quantity - b.quantity) / b.quantity::DOUBLE END AS change
FROM monthly a LEFT JOIN monthly b ON b.m = a.m - INTERVAL 1 YEAR"""


def monthly_sales_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals with the change against the same month of the previous year."""
    headers, lines = _orders_and_lines(spark, data_dir)
    return sales.monthly_sales_yoy(headers, lines)


def approx_daily_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: day count and approximate 1/25/50/75/99th percentiles of day totals."""
    headers, lines = _orders_and_lines(spark, data_dir)
    return sketches.approx_daily_quantity_quantiles(headers, lines)


WEEKDAY_PROFILE_ORDERS_SQL = _DAY_STATS_CTE + """
SELECT year_month, CAST(weekday AS INT) AS weekday, CAST(count(*) AS BIGINT) AS days,
       CAST(sum(n_orders) AS BIGINT) AS orders,
       """ + _ROUND_2DP.format(n="sum(quantity * n_orders)", d="sum(n_orders)") + """ AS mean_quantity
FROM counted GROUP BY year_month, weekday"""


def weekday_profile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-weighted month-by-weekday means in long form, straight from orders and lines.

    One row per month and ISO weekday with a counted day: the days, the
    orders that weight them and the weighted mean. This is the weekday
    profile charted per month, without going through the wide report.
    """
    headers, lines = _orders_and_lines(spark, data_dir)
    days = sales.counted_days(headers, lines)
    weighted = sales.weekday_month_avg(days, weighted=True)
    orders = days.groupBy("year_month", "weekday").agg(F.sum("n_orders").cast("bigint").alias("orders"))
    return weighted.join(orders, ["year_month", "weekday"]).select(
        "year_month", "weekday", "days", "orders", "mean_quantity")
