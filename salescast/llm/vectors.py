"""Embedding columns as packed NumPy blocks, so that tasks work on matrices instead of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``(vec_id, embedding, width)`` without vectors that are NULL, empty or hold NULL or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
            .withColumn("width", F.size("embedding")))


def packed_blocks(vectors: DataFrame, rows: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Pack ``(vec_id, embedding, width)`` into blocks ``(width, ids, matrix, ...)`` of at most ``rows`` vectors.

    ``extra`` names long columns to pack beside the ids.
    """
    longs = ("vec_id", *extra)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                alike = batch.filter(pa.array(widths == width))
                matrix = alike.column("embedding").flatten().to_numpy().reshape(-1, width)
                for at in range(0, len(matrix), rows):
                    packed = [alike.column(c).to_numpy()[at:at + rows].tobytes() for c in longs]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([width], pa.int32()), *[pa.array([p], pa.binary()) for p in packed],
                         pa.array([matrix[at:at + rows].tobytes()], pa.binary())], ["width", *longs, "matrix"])

    schema = "width int, " + ", ".join(f"{c} binary" for c in longs) + ", matrix binary"
    return vectors.select(*longs, "width", "embedding").mapInArrow(run, schema)
