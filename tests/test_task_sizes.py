"""Steps that bring the lines of an order together use more tasks for more lines, whatever the session's setting."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from salescast.operators import generate, orders, quality, reports, sales
from salescast.plans import daily, generation


@pytest.fixture
def tables(spark, monkeypatch):
    monkeypatch.setattr(orders, "LINES_PER_TASK", 10)
    headers = spark.range(50).select((F.col("id") * 2).alias("order_id"), F.lit(dt.date(2024, 1, 1)).alias("order_date"),
                                     F.lit(1).cast("long").alias("agent_id"), F.lit(1).cast("long").alias("customer_id"))
    lines = spark.range(230).select((F.col("id") % 50 * 2).alias("order_id"), (F.col("id") % 7).alias("product_id"),
                                    F.lit(1).cast("long").alias("quantity"), F.lit(dt.datetime(2024, 1, 1, 3)).alias("added_at"))
    return headers, lines


def tasks_by_order(df, capsys) -> set[int]:
    """Numbers of tasks that the plan of ``df`` deals rows over by order alone."""
    df.explain()
    return {int(n) for n in re.findall(r"hashpartitioning\(order_id#\d+L, (\d+)\)", capsys.readouterr().out)}


def test_monthly_revenue(spark, tables, capsys):
    agents = spark.range(1, 2).select(F.col("id").alias("agent_id"), F.lit("north").alias("team"))
    products = spark.range(7).select(F.col("id").alias("product_id"), F.lit("Chair").alias("category"), F.lit(2.0).alias("list_price"))
    report = reports.monthly_revenue(*tables, agents, products)
    assert tasks_by_order(report, capsys) == {23}
    assert {(r["level"], r["orders"], r["quantity"], r["revenue"]) for r in report.collect()} == {
        (level, 50, 230, 460.0) for level in ("team_category", "team", "category", "month")}


def test_line_timestamps(spark, tables, tmp_path, capsys):
    for name, table in zip(("order_headers", "order_lines"), tables):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    stamped = generation.line_timestamps(spark, str(tmp_path))
    assert tasks_by_order(stamped, capsys) == {23} and stamped.count() == 230


def test_hot_key_daily_share(tables, capsys):
    share = sales.hot_key_daily_share(*tables)
    assert tasks_by_order(share, capsys) == {23}
    assert [tuple(r) for r in share.collect()] == [(dt.date(2024, 1, 1), 0, 33, 33 / 230)]


def test_product_daily_sales(tables, capsys):
    daily = sales.product_daily_sales(*tables)
    assert tasks_by_order(daily, capsys) == {23}
    assert sorted(r["lines"] for r in daily.collect()) == [32, 33, 33, 33, 33, 33, 33]


def test_category_daily_sales(spark, tables, capsys):
    products = spark.range(6).select(F.col("id").alias("product_id"), F.lit(" Chair").alias("category"))
    daily = sales.category_daily_sales(*tables, products)
    assert tasks_by_order(daily, capsys) == {23}
    assert {(r["category"], r["quantity"]) for r in daily.collect()} == {("chair", 198), (None, 32)}


def test_surplus_order_product_pairs(tables, capsys):
    lines = tables[1].unionByName(tables[1])
    pairs = quality.surplus_order_product_pairs(lines)
    assert tasks_by_order(pairs, capsys) == {46}
    assert {(r["rows"], r["distinct_rows"]) for r in pairs.collect()} == {(2, 1)} and pairs.count() == 230


def tasks_by(df, columns: str, capsys) -> set[int]:
    """Numbers of tasks that the plan of ``df`` deals rows over by ``columns``."""
    df.explain()
    pattern = ", ".join(rf"{c}#\d+L?" for c in columns.split())
    return {int(n) for n in re.findall(rf"hashpartitioning\({pattern}, (\d+)\)", capsys.readouterr().out)}


def test_lines_of_a_product_and_day_are_grouped(tables, capsys):
    assert tasks_by(sales.product_daily_sales(*tables), "product_id sale_date", capsys) == {23}
    assert tasks_by(sales.hot_key_daily_share(*tables), "product_id sale_date", capsys) == {23}


def test_lines_of_a_category_are_grouped_by_product_and_day_first(spark, tables, capsys):
    products = spark.range(7).select(F.col("id").alias("product_id"), F.lit("Chair").alias("category"))
    assert tasks_by(sales.category_daily_sales(*tables, products), "product_id sale_date", capsys) == {23}


def test_days_of_a_product_are_not_sorted_to_find_its_category(spark, tables, capsys):
    products = spark.range(6).select(F.col("id").alias("product_id"), F.lit(" Chair").alias("category"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a catalogue too large to copy to every task
    try:
        daily = sales.category_daily_sales(*tables, products)
        daily.explain()
        rows = {(r["category"], r["quantity"]) for r in daily.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [product_id" in plan and "Sort [product_id" not in plan
    assert rows == {("chair", 198), (None, 32)}


def test_daily_series(tables, capsys):
    series = sales.daily_sales(*tables)
    assert tasks_by_order(series, capsys) == {23}
    assert [tuple(r) for r in series.collect()] == [(dt.date(2024, 1, 1), 230)]


def test_training_series_of_stored_tables(spark, tables, tmp_path, capsys):
    for name, table in zip(("order_headers", "order_lines"), tables):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    series = daily.sales_series(spark, str(tmp_path))
    assert tasks_by_order(series, capsys) == {23} and series.first()["quantity"] == 230


def test_products_are_pooled_in_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(generate, "POOLED_PER_TASK", 10)
    day = F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int"))
    plan = spark.range(5).select(day.alias("day"), F.lit(1).alias("n_orders"), F.lit(50).alias("n_lines"), F.lit(2).alias("quantity"))
    orders = spark.range(5).select(F.col("id").alias("order_id"), day.alias("order_date"))
    lines = generate.allocate_products(orders, plan, spark.range(40).withColumnRenamed("id", "product_id"))
    assert 20 in tasks_by(lines, "day", capsys)
    assert lines.count() == lines.distinct().count() == 200
