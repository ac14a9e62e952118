"""Name/value model settings turned into typed parameters.

Settings rows are (model_name, setting_name, setting_value) text. Names and
values are trimmed and names compare case-insensitively. Known names map to
estimator parameters; anything else is reported as unknown and ignored.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Setting names the engine understands.
KNOWN_SETTINGS = ["algorithm", "auto_prep", "booster", "rounds", "max_depth", "learning_rate",
                  "objective", "base_score", "eval_metric", "early_stopping_rounds", "cutoff_date"]

# Defaults of the typed parameters.
DEFAULTS = {"rounds": 1000, "max_depth": 3, "learning_rate": 0.01, "eval_metric": "mae",
            "early_stopping_rounds": None, "cutoff_date": "2024-01-01"}

# Settings that are understood but not applied: boosted trees start from the training mean, and the
# daily models train on every day before the cutoff, which leaves none to decide when to stop.
NOT_APPLIED = ["base_score", "early_stopping_rounds"]


def parse_settings(settings: DataFrame) -> DataFrame:
    """One typed parameter row per model; a model with conflicting values for a known name is left out.

    Columns: model_name, rounds, max_depth, learning_rate, eval_metric,
    early_stopping_rounds, cutoff_date, unknown_keys (sorted), plus the raw
    text of algorithm, auto_prep, booster, objective and base_score.
    """
    rows = settings.select(
        "model_name", F.trim("setting_name").alias("name"),
        F.lower(F.trim("setting_name")).alias("key"), F.trim("setting_value").alias("value"))
    rows = rows.withColumn("value", F.when(F.col("key") == "eval_metric", F.lower("value"))
                           .otherwise(F.col("value")))
    known = rows.where(F.col("key").isin(KNOWN_SETTINGS))
    per_key = known.groupBy("model_name", "key").agg(
        F.countDistinct("value").alias("variants"), F.first("value").alias("value"))
    conflicted = per_key.where(F.col("variants") > 1).select("model_name").distinct()
    wide = (per_key.groupBy("model_name").pivot("key", KNOWN_SETTINGS).agg(F.first("value")))
    unknown = (rows.where(~F.col("key").isin(KNOWN_SETTINGS)).groupBy("model_name")
               .agg(F.array_sort(F.collect_set("name")).alias("unknown_keys")))
    models = rows.select("model_name").distinct()
    parsed = (models.join(wide, "model_name", "left").join(unknown, "model_name", "left")
              .join(conflicted, "model_name", "left_anti"))
    return parsed.select(
        "model_name",
        F.coalesce(F.col("rounds").try_cast("int"), F.lit(DEFAULTS["rounds"])).alias("rounds"),
        F.coalesce(F.col("max_depth").try_cast("int"), F.lit(DEFAULTS["max_depth"])).alias("max_depth"),
        F.coalesce(F.col("learning_rate").try_cast("double"),
                   F.lit(DEFAULTS["learning_rate"])).alias("learning_rate"),
        F.coalesce(F.col("eval_metric"), F.lit(DEFAULTS["eval_metric"])).alias("eval_metric"),
        F.col("early_stopping_rounds").try_cast("int").alias("early_stopping_rounds"),
        F.coalesce(F.try_to_date("cutoff_date", "yyyy-MM-dd"),
                   F.lit(DEFAULTS["cutoff_date"]).cast("date")).alias("cutoff_date"),
        F.coalesce("unknown_keys", F.array().cast("array<string>")).alias("unknown_keys"),
        "algorithm", "auto_prep", "booster", "objective", "base_score")


@dataclass
class ModelSettings:
    """Typed settings of one model, as applied to an estimator."""

    model_name: str
    rounds: int = DEFAULTS["rounds"]
    max_depth: int = DEFAULTS["max_depth"]
    learning_rate: float = DEFAULTS["learning_rate"]
    eval_metric: str = DEFAULTS["eval_metric"]
    early_stopping_rounds: int | None = None
    cutoff_date: dt.date = dt.date(2024, 1, 1)
    auto_prep: bool = False
    unknown_keys: list[str] = field(default_factory=list)
    not_applied: list[str] = field(default_factory=list)

    @classmethod
    def from_row(cls, row) -> "ModelSettings":
        algorithm = (row["algorithm"] or "boosted_trees").lower()
        if algorithm not in ("boosted_trees", "algo_xgboost", "xgboost", "gbt"):
            raise ValueError(f"model {row['model_name']}: unsupported algorithm {row['algorithm']!r}")
        not_applied = [k for k in NOT_APPLIED if row[k] is not None]
        return cls(model_name=row["model_name"], rounds=row["rounds"], max_depth=row["max_depth"],
                   learning_rate=row["learning_rate"], eval_metric=row["eval_metric"],
                   early_stopping_rounds=row["early_stopping_rounds"], cutoff_date=row["cutoff_date"],
                   auto_prep=(row["auto_prep"] or "").upper() == "ON",
                   unknown_keys=list(row["unknown_keys"]), not_applied=not_applied)


def load_settings(settings: DataFrame, model_name: str) -> ModelSettings:
    """The typed settings of ``model_name`` (one small row reaches the driver)."""
    rows = parse_settings(settings.where(F.col("model_name") == model_name)).collect()
    if not rows:
        raise KeyError(f"no usable settings for model {model_name!r}")
    return ModelSettings.from_row(rows[0])
