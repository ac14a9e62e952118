"""Forecasts per product and forecast ranges: their laws at a scale that can be learned."""

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F

from salescast.plans import demand


def test_product_demand_is_near_and_knows_new_categories(spark, tmp_path):
    found = demand.product_demand_forecast(spark, data_dir("sf0.1"), target=str(tmp_path)).cache()
    products = spark.read.parquet(f"{data_dir('sf0.1')}/products.parquet")
    assert found.count() == 12 * products.count() == found.select("product_id", "year_month").distinct().count()
    assert found.where("prediction IS NULL").isEmpty()
    error = found.agg(F.sum(F.abs(F.col("actual") - F.col("prediction"))) / F.sum("actual")).first()[0]
    assert error <= 0.35


def test_later_orders_and_spelling_change_no_prediction(spark, tmp_path):
    # Made-up orders: product 3 is new and its category unknown to the training rows.
    def run(name, later, chair):
        folder = tmp_path / name
        days = [dt.date(2022 + i // 24, 1 + (i // 2) % 12, 5) for i in range(48)] + [dt.date(2024, 5, 1)] * later
        headers = [(i, day) for i, day in enumerate(days)]
        lines = [(1 + i % 2, i, 10 + 5 * (i % 2) + (i // 2) % 12) for i, _ in headers]
        spark.createDataFrame(headers, "order_id long, order_date date").write.parquet(str(folder / "order_headers.parquet"))
        spark.createDataFrame(lines, "product_id long, order_id long, quantity long").write.parquet(str(folder / "order_lines.parquet"))
        spark.createDataFrame([(1, chair), (2, None), (3, "Hammock")], "product_id long, category string").write.parquet(
            str(folder / "products.parquet"))
        found = demand.product_demand_forecast(spark, str(folder), rounds=5, target=str(folder / "out")).collect()
        return {(r["product_id"], r["year_month"]): r["prediction"] for r in found}

    plain = run("plain", 0, "Chair")
    assert len(plain) == 36 and all(p > 0 for p in plain.values())
    assert run("later", 9, " CHAIR  ") == plain
