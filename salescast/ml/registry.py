"""Named models stored under a folder: save (replacing), load and drop.

Each save adds a version and commits it, so readers of the earlier model are
not disturbed. Dropping commits a version without a model; it works for models
of earlier sessions too, and dropping a name that does not exist is no error.
Old versions stay on disk.
"""

from __future__ import annotations

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from salescast.sources.store import commit_version, current_version, path_exists


def model_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Where the current model ``name`` lies; ``None`` if there is none."""
    version = current_version(spark, posixpath.join(root, name))
    path = posixpath.join(root, name, "model", f"v={version}")
    return path if version is not None and path_exists(spark, path) else None


def save_model(model: PipelineModel, root: str, name: str, trained_on: str = "") -> str:
    """Store ``model`` as ``name``, replacing an older model of that name; ``trained_on`` describes its training."""
    spark, store = SparkSession.builder.getOrCreate(), posixpath.join(root, name)
    version = (current_version(spark, store) or 0) + 1
    path = posixpath.join(store, "model", f"v={version}")
    model.write().overwrite().save(path)
    commit_version(spark, store, {"about": spark.createDataFrame([(trained_on,)], "trained_on string")}, version)
    return path


def load_model(root: str, name: str, trained_on: str | None = None) -> PipelineModel:
    """The model ``name``; with ``trained_on`` only if it was trained so. Raises ``KeyError`` if there is none."""
    spark = SparkSession.builder.getOrCreate()
    path = model_path(spark, root, name)
    if path is not None and trained_on is not None:
        about = spark.read.parquet(path.replace("/model/v=", "/about/v=")).first()
        path = path if about["trained_on"] == trained_on else None
    if path is None:
        raise KeyError(f"no such model: {name}")
    return PipelineModel.load(path)


def drop_model(spark: SparkSession, root: str, name: str) -> bool:
    """Drop model ``name``, whichever session saved it; returns whether there was one."""
    if model_path(spark, root, name) is None:
        return False
    store = posixpath.join(root, name)
    return commit_version(spark, store, {}, current_version(spark, store) + 1)
