"""Classification jobs: the five-class case classifier, its confusion counts and input preparation."""

from __future__ import annotations

import posixpath

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.ml import classifier, registry
from salescast.ml.settings import parse_settings
from salescast.session import shared_dir
from salescast.sources import store
from salescast.sources.tables import TABLE_COLUMNS, scan_table

FEATURES = [c for c in TABLE_COLUMNS["class_cases"] if c.startswith("col_")]
CLASSES = 5


def _test_case(case_id) -> F.Column:
    """Cases whose id is divisible by 5 are held out for scoring."""
    return F.pmod(F.col(case_id), F.lit(5)) == 0


def _classifier_params(spark: SparkSession, data_dir: str, model_name: str) -> tuple[dict, bool, list]:
    settings = scan_table(spark, data_dir, "model_settings").where(F.col("model_name") == model_name)
    raw = {r["key"]: r["value"] for r in settings.select(
        F.lower(F.trim("setting_name")).alias("key"), F.trim("setting_value").alias("value")).collect()}
    parsed = parse_settings(settings).collect()
    unknown = list(parsed[0]["unknown_keys"]) if parsed else []
    params = {"maxIter": int(raw["rounds"]) if "rounds" in raw else None,
              "maxDepth": int(raw["max_depth"]) if "max_depth" in raw else None,
              "stepSize": float(raw["learning_rate"]) if "learning_rate" in raw else None}
    return params, raw.get("auto_prep", "ON").upper() == "ON", unknown


def _fit(spark: SparkSession, data_dir: str, model_name: str, target: str | None):
    root = target or posixpath.join(shared_dir(spark), "salescast")
    params, auto_prep, _ = _classifier_params(spark, data_dir, model_name)
    cases = classifier.labelled(scan_table(spark, data_dir, "class_cases"), "target")
    train = cases.where(~_test_case("case_id")).persist()
    model = classifier.classifier_pipeline(FEATURES, "target", params, auto_prep).fit(train)
    train.unpersist()
    registry.save_model(model, posixpath.join(root, "models"), model_name)
    return model, cases.where(_test_case("case_id")), root


def case_classifier_run(spark: SparkSession, data_dir: str, model_name: str = "case_classifier",
                        target: str | None = None) -> DataFrame:
    """Train the five-class classifier on cases with ids not divisible by 5 and score the others.

    The fitted model is stored under its name, replacing an older one.
    """
    model, test, root = _fit(spark, data_dir, model_name, target)
    scored = model.transform(test).select("case_id", F.col("target").cast("int"),
                                          F.col("prediction").cast("int"))
    return store.materialize(scored, posixpath.join(root, "warehouse", "classifier_scores", model_name))


def case_classifier_confusion(spark: SparkSession, data_dir: str,
                              model_name: str = "case_classifier") -> DataFrame:
    """Counts of held-out cases per (target, prediction) class pair, all 25 pairs listed."""
    scored = case_classifier_run(spark, data_dir, model_name)
    counts = scored.groupBy("target", "prediction").agg(F.count(F.lit(1)).alias("cases"))
    grid = spark.range(CLASSES * CLASSES).select(
        F.floor(F.col("id") / CLASSES).cast("int").alias("target"),
        F.pmod(F.col("id"), F.lit(CLASSES)).cast("int").alias("prediction"))
    return grid.join(counts, ["target", "prediction"], "left").select(
        "target", "prediction", F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"))


def prepare_features_auto(spark: SparkSession, data_dir: str,
                          model_name: str = "case_classifier") -> DataFrame:
    """Automatic preparation of classifier inputs: mean imputation and standard scaling.

    The preparation is fitted on the training cases and applied to all
    cases; the result holds case_id, target and the ten prepared features.
    Imputation runs when the model's auto_prep setting is on (the default).
    Otherwise the scales come from the complete training cases and missing
    values stay missing (NaN).
    """
    _, auto_prep, _ = _classifier_params(spark, data_dir, model_name)
    cases = scan_table(spark, data_dir, "class_cases")
    stages, column = classifier.preparation_stages(FEATURES, auto_prep, scale=True)
    train = cases.where(~_test_case("case_id"))
    prep: PipelineModel = Pipeline(stages=stages).fit(train if auto_prep else train.dropna(subset=FEATURES))
    values = vector_to_array(F.col(column))
    return prep.transform(cases).select("case_id", "target",
                                        *[values[i].alias(c) for i, c in enumerate(FEATURES)])
