"""The daily roll-up and the jobs built on the daily series, against DuckDB."""

import pytest

from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from salescast.plans import daily

CASES = [
    ("daily_sales_rollup", daily.DAILY_SALES_ROLLUP_SQL),
    ("daily_sales_preview", daily.DAILY_SALES_PREVIEW_SQL),
    ("train_test_split", daily.TRAIN_TEST_SPLIT_SQL),
    ("calendar_features", daily.CALENDAR_FEATURES_SQL),
    ("cyclical_encode", daily.CYCLICAL_ENCODE_SQL),
    ("training_target_summary", daily.TRAINING_TARGET_SUMMARY_SQL),
    ("labelled_series_weekday_baseline", daily.LABELLED_SERIES_WEEKDAY_BASELINE_SQL),
    ("weekday_month_pivot_report", daily.WEEKDAY_MONTH_PIVOT_REPORT_SQL),
    ("weekday_month_plain_avg", daily.WEEKDAY_MONTH_PLAIN_AVG_SQL),
    ("monthly_sales_yoy", daily.MONTHLY_SALES_YOY_SQL),
    ("export_daily_sales_csv", daily.EXPORT_DAILY_SALES_CSV_SQL),
    ("weekday_profile_orders", daily.WEEKDAY_PROFILE_ORDERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    result = getattr(daily, name)(spark, folder)
    assert_same_rows(rows_of_spark(result), rows_of_duck(duck(folder), sql))


def test_weighted_mean_worked_case(spark):
    """Mondays with totals 10 (3 orders, one without lines) and 30 (1 order) average 15.00."""
    from pyspark.sql import functions as F
    from salescast.operators import sales
    # Made-up orders for the worked case.
    headers = spark.createDataFrame(
        [(1, "2024-01-01"), (2, "2024-01-01"), (3, "2024-01-01"), (4, "2024-01-08"), (5, "2024-01-02"),
         (6, "2024-01-15")], "order_id long, d string").select("order_id", F.col("d").cast("date").alias("order_date"))
    lines = spark.createDataFrame([(1, 4), (2, 6), (4, 30), (5, 7)], "order_id long, quantity long")
    pivot = sales.weekday_month_pivot(headers, lines).collect()[0]
    assert (pivot["mon"], pivot["tue"], pivot["wed"]) == (15.0, 7.0, None)
    plain = sales.weekday_month_pivot(headers, lines, weighted=False).collect()[0]
    assert plain["mon"] == 20.0


def test_rounding_is_exact_half_away_from_zero(spark):
    from salescast.functions import exact_ratio_2dp
    rows = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (5, 0)], "n long, d long")
    got = [r[0] for r in rows.select(exact_ratio_2dp("n", "d")).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None]
