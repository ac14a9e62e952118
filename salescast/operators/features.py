"""Model inputs from a daily series: calendar features, time split, cyclical encodings."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions import date_parts, feed_day_reason, parse_dd_mon_yy, weekday_number

CALENDAR_FEATURES = ["weekday", "quarter", "month", "year"]


def calendar_features(df: DataFrame, date_col: str = "sale_date",
                      weekday: str = "iso") -> DataFrame:
    """Add weekday (by convention), quarter, month and year of ``date_col``."""
    return df.withColumns({"weekday": weekday_number(date_col, weekday), **date_parts(date_col)})


def _as_date(cutoff) -> F.Column:
    if isinstance(cutoff, (dt.date, str)):
        return F.lit(str(cutoff)).cast("date")
    return cutoff


def split_label(date_col: str, cutoff) -> F.Column:
    """'train' before the cutoff, 'test' on or after it, NULL for a NULL date."""
    d = F.col(date_col)
    c = _as_date(cutoff)
    return F.when(d < c, F.lit("train")).when(d >= c, F.lit("test"))


def time_split(df: DataFrame, date_col: str, cutoff) -> tuple[DataFrame, DataFrame]:
    """Training rows (before ``cutoff``) and test rows (on or after it); NULL dates in neither."""
    c = _as_date(cutoff)
    return df.where(F.col(date_col) < c), df.where(F.col(date_col) >= c)


def cyclical_encode(df: DataFrame, col, period: float, prefix: str) -> DataFrame:
    """Add ``<prefix>_sin`` and ``<prefix>_cos`` of ``2*pi*x/period``."""
    x = F.col(col) if isinstance(col, str) else col
    angle = F.lit(2 * math.pi) * x / F.lit(float(period))
    return df.withColumns({f"{prefix}_sin": F.sin(angle), f"{prefix}_cos": F.cos(angle)})


def weekday_baseline(series: DataFrame, cutoff, date_col: str = "sale_date",
                     target: str = "quantity") -> DataFrame:
    """Series labelled train/test with the training mean of its ISO weekday on test days.

    The baseline table has at most seven rows, so joining it back is a broadcast.
    """
    labelled = series.withColumns({"split": split_label(date_col, cutoff),
                                   "_wd": weekday_number(date_col, "iso")})
    means = (labelled.where((F.col("split") == "train") & F.col(target).isNotNull())
             .groupBy("_wd").agg(F.avg(target).alias("_baseline")))
    joined = labelled.join(F.broadcast(means), "_wd", "left")
    prediction = F.when(F.col("split") == "test", F.col("_baseline")).cast("double")
    return joined.select(date_col, target, "split", prediction.alias("prediction"))


def attach_predictions(series: DataFrame, predictions: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """The series with each day's prediction (``case_id`` = date); days without one get NULL."""
    scored = predictions.select(F.col("case_id").alias(date_col), "prediction")
    return series.join(scored, date_col, "left")


def feature_frame(df: DataFrame, case_id: str, features: list[str], target: str) -> DataFrame:
    """The model inputs only: the case id (kept for joining back, not a feature), features, target."""
    return df.select(case_id, *features, target)


def validate_sale_dates(df: DataFrame, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Split rows by whether ``text_col`` is a valid DD-MON-YY day.

    Returns the valid rows with ``sale_date`` added and the rejected rows
    with the ``reason`` (``null_day``, ``bad_month`` or ``bad_day``).
    """
    checked = df.withColumns({"sale_date": parse_dd_mon_yy(text_col), "reason": feed_day_reason(text_col)})
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    rejected = checked.where(F.col("reason").isNotNull()).drop("sale_date")
    return valid, rejected
