"""Five-class boosted-tree classification with Spark ML.

Spark's ``GBTClassifier`` is binary, so the multiclass model is
``OneVsRest`` over it: one boosted model per class, the class with the
highest margin wins. The per-class models are fitted in parallel threads.
Settings from the settings table apply where given (rounds -> ``maxIter``,
max_depth -> ``maxDepth``, learning_rate -> ``stepSize``); other parameters
keep Spark's defaults. With auto preparation on, missing feature values are
imputed with the training mean; otherwise they are kept as NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.feature import Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_SEED = 7


def preparation_stages(features: list[str], auto_prep: bool, scale: bool = False,
                       categories: Sequence[str] = ()) -> tuple[list, str]:
    """Imputation (when ``auto_prep``), encoding, assembly and optional scaling; returns stages and the vector column.

    ``categories`` are text columns. Each value seen in training gets a number,
    which trees treat as a name and not as a size; values never seen and NULL
    share one number more.
    """
    stages, inputs = [], list(features)
    if auto_prep:
        inputs = [f"{c}_prep" for c in features]
        stages.append(Imputer(inputCols=features, outputCols=inputs, strategy="mean"))
    if categories:
        encoded = [f"{c}_number" for c in categories]
        stages.append(StringIndexer(inputCols=list(categories), outputCols=encoded, handleInvalid="keep"))
        inputs += encoded
    stages.append(VectorAssembler(inputCols=inputs, outputCol="assembled", handleInvalid="keep"))
    column = "assembled"
    if scale:
        stages.append(StandardScaler(inputCol="assembled", outputCol="scaled", withMean=True, withStd=True))
        column = "scaled"
    return stages, column


def classifier_pipeline(features: list[str], target: str, params: dict, auto_prep: bool = True) -> Pipeline:
    """Preparation plus one-vs-rest boosted trees configured from ``params``."""
    stages, column = preparation_stages(features, auto_prep)
    gbt = GBTClassifier(featuresCol=column, labelCol="label", seed=MODEL_SEED,
                        **{k: v for k, v in params.items() if v is not None})
    stages.append(OneVsRest(classifier=gbt, featuresCol=column, labelCol="label", parallelism=5))
    return Pipeline(stages=stages)


def labelled(df: DataFrame, target: str) -> DataFrame:
    return df.withColumn("label", F.col(target).cast("double"))
