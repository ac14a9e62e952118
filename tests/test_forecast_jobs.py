"""Forecasts joined to the series, ahead of it, and over generated orders, with the model of 20 rounds."""

import os

import pytest
from pyspark.sql import functions as F
from salescast.plans import classify

FAST = "sales_forecast_fast"


@pytest.mark.parametrize("switch", ["ON", "OFF"])
def test_prepared_features_lose_only_missing_values(spark, tmp_path, switch):
    cases = [(i, *[i * 0.01 + c for c in range(10)], i % 5) for i in range(40)]
    cases[3] = (3, None, *cases[3][2:])
    columns = ", ".join(f"col_{i:02d} double" for i in range(1, 11))
    spark.createDataFrame(cases, f"case_id long, {columns}, target int").write.parquet(str(tmp_path / "class_cases.parquet"))
    (spark.createDataFrame([("case_classifier", "auto_prep", switch)], "model_name string, setting_name string, setting_value string")
     .write.parquet(str(tmp_path / "model_settings.parquet")))
    prepared = classify.prepare_features_auto(spark, str(tmp_path))
    missing = [r["case_id"] for r in prepared.where(F.isnan("col_01")).collect()]
    assert missing == ([] if switch == "ON" else [3])
    assert prepared.where(F.isnan("col_02")).isEmpty()
