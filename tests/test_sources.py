"""CSV export and the exported layouts read back; versioned stores; feed parsing edge cases."""

import datetime as dt
import os

from pyspark.sql import functions as F
from salescast.functions import parse_dd_mon_yy, whole_number
from salescast.sources import store


def _write_text(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text)
    return str(path)


def test_versioned_store_keeps_last_commit(spark, tmp_path):
    root = str(tmp_path / "store")
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    assert store.commit_version(spark, root, {"t": a}, 1)
    assert not store.commit_version(spark, root, {"t": b}, 1)
    assert store.commit_version(spark, root, {"t": b}, 2)
    assert store.read_versioned(spark, root, "t").count() == 2
    assert store.read_versioned(spark, root, "t", 1).count() == 1
    counts = store.reload_tables(spark, root + "2", {"t": b, "u": a}).collect()
    assert sorted((r["table_name"], r["row_count"]) for r in counts) == [("t", 2), ("u", 1)]


def test_feed_text_parsing(spark):
    # Made-up feed texts, including malformed ones.
    days = ["07-MAR-21", " 07-Mar-21 ", "31-APR-21", "29-FEB-23", "01-IAN-21", "01-JAN-99", "", None, "7-MAR-21"]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in days], "t string")
           .select(parse_dd_mon_yy("t")).collect()]
    assert got == [dt.date(2021, 3, 7), dt.date(2021, 3, 7), None, None, None, dt.date(1999, 1, 1),
                   None, None, None]
    qty = ["105", " 105", "105.0", "105.00", "-3", "1O5", "n/a", "", "1.5", None, "99999999999999999999"]
    got = [r[0] for r in spark.createDataFrame([(q,) for q in qty], "t string")
           .select(whole_number("t")).collect()]
    assert got == [105, 105, 105, 105, -3, None, None, None, None, None, None]


def test_attach_predictions_left_join(spark):
    from salescast.operators.features import attach_predictions
    series = spark.createDataFrame([(dt.date(2024, 1, 1), 5), (dt.date(2023, 1, 1), 4)], "sale_date date, quantity long")
    preds = spark.createDataFrame([(dt.date(2024, 1, 1), 5, 4.5)], "case_id date, actual long, prediction double")
    got = {r["sale_date"]: r["prediction"] for r in attach_predictions(series, preds).collect()}
    assert got == {dt.date(2024, 1, 1): 4.5, dt.date(2023, 1, 1): None}
    assert attach_predictions(series, preds).where(F.col("prediction").isNull()).count() == 1


def test_validate_sale_dates_splits_rows(spark):
    from salescast.operators.features import validate_sale_dates
    # Made-up day texts, one per outcome.
    df = spark.createDataFrame([("01-JAN-95",), ("29-FEB-24",), ("01-XXX-20",), ("30-FEB-24",), (None,)], "t string")
    valid, rejected = validate_sale_dates(df, "t")
    assert sorted(r["sale_date"] for r in valid.collect()) == [dt.date(1995, 1, 1), dt.date(2024, 2, 29)]
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_day", "bad_month", "null_day"]


def test_failed_reload_keeps_previous_tables(spark, tmp_path):
    import pytest
    root = str(tmp_path / "tables")
    old = spark.createDataFrame([(1,), (2,)], "x int")
    store.reload_tables(spark, root, {"a": old, "b": old})
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom")))
                                    .otherwise(F.col("id")).cast("int").alias("x"))
    with pytest.raises(Exception):
        store.reload_tables(spark, root, {"a": spark.createDataFrame([(9,)], "x int"), "b": failing})
    assert store.current_version(spark, root) == 1
    assert sorted(r["x"] for r in store.read_versioned(spark, root, "a").collect()) == [1, 2]


def test_date_helpers(spark):
    from salescast.functions import compose_timestamp, iso_week_start, month_labels, weekday_number
    row = spark.createDataFrame([(dt.date(2024, 1, 3),)], "d date").select(
        *[c.alias(k) for k, c in month_labels("d").items()], iso_week_start("d").alias("week"),
        compose_timestamp("d", F.lit(5), F.lit(6), F.lit(7)).alias("ts"),
        weekday_number("d", "iso").alias("iso"), weekday_number("d", "sunday1").alias("sun1"),
        weekday_number("d", "monday0").alias("mon0")).first()
    assert (row["year_month"], row["month_name"], row["month_start"]) == ("2024-01", "JANUARY", dt.date(2024, 1, 1))
    assert row["week"] == dt.date(2024, 1, 1) and row["ts"] == dt.datetime(2024, 1, 3, 5, 6, 7)
    assert (row["iso"], row["sun1"], row["mon0"]) == (3, 4, 2)


def test_clean_label_is_unicode_aware(spark):
    from salescast.operators.sales import clean_label
    # Made-up city names with case and spacing noise, including a no-break space and a tab.
    rows = [("  Iași ",), ("IAȘI",), ("iași",), ("Cluj  Napoca",), ("\tSOFA  BED ",), ("   ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(clean_label("c")).collect()]
    assert got == ["iași", "iași", "iași", "cluj napoca", "sofa bed", None, None]


def test_earlier_results_stay_readable_after_a_later_run(spark, tmp_path):
    from salescast.sources.store import materialize
    first = materialize(spark.range(3), str(tmp_path / "t"))
    materialize(spark.range(9), str(tmp_path / "t"))
    assert first.count() == 3


def test_an_export_read_back_outlasts_the_next_one(spark, tmp_path):
    from salescast.plans import daily
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = daily.export_daily_sales_csv(spark, folder, str(tmp_path / "csv"))
    again = daily.export_daily_sales_csv(spark, folder, str(tmp_path / "csv"))
    assert first.collect() == again.collect()
