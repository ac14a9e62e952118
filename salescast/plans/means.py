"""Jobs over the wide month-by-weekday means export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import profiles
from salescast.sources.tables import scan_table

_DAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]

WEEKDAY_MEANS_LOAD_SQL = """
SELECT series_id,
       CASE WHEN regexp_matches(month_key, '^[0-9]{4}-(0[1-9]|1[0-2])$')
            THEN CAST(month_key || '-01' AS DATE) END AS month_start,
       mon, tue, wed, thu, fri, sat, sun
FROM weekday_means"""


def _means(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "weekday_means")


def weekday_means_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide means with the month as a date (first day); invalid month keys give NULL."""
    return profiles.weekday_means_typed(_means(spark, data_dir))


_LONG = " UNION ALL ".join(
    f"SELECT series_id, month_key, {i} AS weekday, max({d}) AS value FROM weekday_means GROUP BY 1, 2"
    for i, d in enumerate(_DAYS, start=1))

WEEKDAY_PROFILE_LONG_SQL = f"""
SELECT series_id, month_key, CAST(weekday AS INT) AS weekday, value
FROM ({_LONG}) WHERE value IS NOT NULL"""


def weekday_profile_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series, month and weekday with a value."""
    return profiles.weekday_profile_long(_means(spark, data_dir))


PIVOT_VALUE_RANGE_SQL = """
SELECT series_id, min(least(mon, tue, wed, thu, fri, sat, sun)) AS min_value,
       max(greatest(mon, tue, wed, thu, fri, sat, sun)) AS max_value,
       CAST(sum((mon IS NOT NULL)::INT + (tue IS NOT NULL)::INT + (wed IS NOT NULL)::INT
                + (thu IS NOT NULL)::INT + (fri IS NOT NULL)::INT + (sat IS NOT NULL)::INT
                + (sun IS NOT NULL)::INT) AS BIGINT) AS cells
FROM weekday_means GROUP BY series_id"""


def pivot_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest weekday mean per series, and its non-NULL cells."""
    return profiles.pivot_value_range(_means(spark, data_dir))


_DISTINCT_LONG = " UNION ALL ".join(
    f"SELECT series_id, {i} AS weekday, {d} AS value FROM d" for i, d in enumerate(_DAYS, start=1))

WEEKDAY_PROFILE_NORMALIZED_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM weekday_means),
long AS (SELECT * FROM ({_DISTINCT_LONG}) WHERE value IS NOT NULL),
lvl AS (SELECT series_id, avg(value) AS level FROM long GROUP BY 1)
SELECT l.series_id, CAST(l.weekday AS INT) AS weekday, avg(l.value) AS mean_value,
       CASE WHEN v.level <> 0 THEN avg(l.value) / v.level END AS index
FROM long l JOIN lvl v ON v.series_id = l.series_id
GROUP BY l.series_id, l.weekday, v.level"""


def weekday_profile_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, each weekday's mean relative to the series' overall mean."""
    return profiles.weekday_profile_normalized(_means(spark, data_dir))
