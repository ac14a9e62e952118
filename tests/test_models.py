"""Settings parsing, forecasting and classification jobs: SQL where exact, laws otherwise."""

import datetime
import math
import pathlib

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from salescast.plans import classify
from salescast.sources import store


def test_settings_parse_conflicts_and_unknown_keys(spark):
    # Made-up settings rows for the test.
    rows = [("m1", " Rounds ", " 20"), ("m1", "rounds", "20"), ("m1", "Subsample", "0.8"),
            ("m1", "alpha", "1"), ("m2", "max_depth", "3"), ("m2", "MAX_DEPTH", "4"),
            ("m3", "eval_metric", "RMSE"), ("m3", "Eval_Metric", "rmse ")]
    df = spark.createDataFrame(rows, "model_name string, setting_name string, setting_value string")
    from salescast.ml.settings import parse_settings
    got = {r["model_name"]: r for r in parse_settings(df).collect()}
    assert set(got) == {"m1", "m3"}
    assert got["m1"]["rounds"] == 20 and got["m1"]["unknown_keys"] == ["Subsample", "alpha"]
    assert got["m3"]["eval_metric"] == "rmse" and got["m3"]["learning_rate"] == 0.01


def test_classifier_run_and_confusion(spark):
    folder = data_dir("sf0.01")
    scored = classify.case_classifier_run(spark, folder)
    n_test = spark.read.parquet(f"{folder}/class_cases.parquet").where("case_id % 5 = 0").count()
    assert scored.count() == n_test
    assert scored.where(~F.col("prediction").between(0, 4)).count() == 0
    confusion = classify.case_classifier_confusion(spark, folder).collect()
    assert len(confusion) == 25 and sum(r["cases"] for r in confusion) == n_test
