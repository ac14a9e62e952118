"""Month-by-weekday means in wide form: loading, reshaping, profiles and ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions import month_start
from salescast.operators.sales import WEEKDAY_COLUMNS


def weekday_means_typed(wide: DataFrame, key: str = "series_id") -> DataFrame:
    """The wide means with ``month_start`` (first day of ``month_key``; NULL if not a month)."""
    return wide.select(key, month_start("month_key").alias("month_start"), *WEEKDAY_COLUMNS)


def weekday_profile_long(wide: DataFrame, keys: tuple[str, ...] = ("series_id", "month_key")) -> DataFrame:
    """One row per key and weekday (1 mon .. 7 sun) with a non-NULL value.

    Several rows for one key collapse to the largest non-NULL value per
    weekday, which also makes exact copies count once.
    """
    merged = wide.groupBy(*keys).agg(*[F.max(c).alias(c) for c in WEEKDAY_COLUMNS])
    long = merged.unpivot(list(keys), WEEKDAY_COLUMNS, "day_name", "value")
    weekday = F.array_position(F.array(*[F.lit(c) for c in WEEKDAY_COLUMNS]), F.col("day_name"))
    return long.where(F.col("value").isNotNull()).select(
        *keys, weekday.cast("int").alias("weekday"), "value")


def pivot_value_range(wide: DataFrame, key: str = "series_id") -> DataFrame:
    """Smallest and largest non-NULL cell per series and the count of non-NULL cells."""
    cells = sum((F.col(c).isNotNull().cast("bigint") for c in WEEKDAY_COLUMNS), F.lit(0))
    return wide.groupBy(key).agg(
        F.min(F.least(*WEEKDAY_COLUMNS)).alias("min_value"),
        F.max(F.greatest(*WEEKDAY_COLUMNS)).alias("max_value"),
        F.sum(cells).cast("bigint").alias("cells"))


def weekday_profile_normalized(wide: DataFrame, key: str = "series_id") -> DataFrame:
    """Per series and weekday, the mean cell and its ratio to the series' mean cell.

    Exact copy rows count once. The per-weekday sums feed the series level, so
    the cells are read once and each series has at most seven rows to combine.
    """
    long = (wide.distinct()
            .unpivot([key, "month_key"], WEEKDAY_COLUMNS, "day_name", "value")
            .where(F.col("value").isNotNull()))
    weekday = F.array_position(F.array(*[F.lit(c) for c in WEEKDAY_COLUMNS]), F.col("day_name"))
    per_day = long.groupBy(key, weekday.cast("int").alias("weekday")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("cells"))
    level = per_day.groupBy(key).agg((F.sum("total") / F.sum("cells")).alias("level"))
    mean_value = F.col("total") / F.col("cells")
    return per_day.join(level, key).select(
        key, "weekday", mean_value.cast("double").alias("mean_value"),
        F.when(F.col("level") != 0, mean_value / F.col("level")).cast("double").alias("index"))
