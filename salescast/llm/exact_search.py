"""Exact top-k search by inner product, pruned with segment statistics from coarse to fine.

Vectors are cut into segments. From the mean and deviation of each segment
alone follows an upper bound of the inner product, which is a lower bound of
the distance: within a segment of length L it is at most
L * (mean * mean + deviation * deviation). Four segments rule out most
candidates, sixteen more of the rest, and only the survivors are scored in
full. Candidates and queries are dealt to parts of bounded size. Each pair of
parts meets in one task, which gets every block once and returns at most k rows
per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.llm.vectors import packed_blocks, usable_vectors
from salescast.session import ship_package
from salescast.sources.tables import scan_table

QUERY_ROWS, VECTOR_ROWS = 256, 4096
LEAST_PARTS = 8  # of the candidates, so that small tables use several tasks
PART_VALUES, QUERY_PART_VALUES = 1 << 22, 1 << 20  # components that a part may hold: 32 and 8 MB
SEGMENTS = (4, 16)


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that a dot product of two rows is the bound."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    scale = [len(p.T) ** 0.5 for p in parts]
    return np.stack([f(p, axis=1) * s for f in (np.mean, np.std) for p, s in zip(parts, scale)], axis=1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search_block(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` best candidates of the block for each query, the query's own id left out."""
    coarse, fine = (segment_features(vectors, s) for s in SEGMENTS)
    bounds = segment_features(queries, SEGMENTS[0]) @ coarse.T
    narrow = segment_features(queries, SEGMENTS[1])
    for query, own, bound, features in zip(queries, query_ids, bounds, narrow):
        others = ids != own
        first = np.flatnonzero(others)
        if len(first) > k:
            first = first[np.argpartition(-bound[first], k - 1)[:k]]
            least = (vectors[first] @ query).min()
            slack = 1e-9 * (1 + abs(least) + np.abs(bound).max())  # rounding of the bounds
            left = np.flatnonzero(others & (bound >= least - slack))
            left = left[fine[left] @ features >= least - slack]
        else:
            left = first
        scores = vectors[left] @ query
        top = _best(ids[left], scores, k)
        yield own, ids[left][top], scores[top]


def _search(k: int):
    def run(stored: pa.Table, asked: pa.Table) -> pa.Table:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for block in stored.to_pylist():
            ids, vectors = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["vectors"]).reshape(-1, block["width"])
            for query in asked.to_pylist():
                if query["query_width"] != block["width"]:
                    continue
                queries = np.frombuffer(query["queries"]).reshape(-1, block["width"])
                for own, found, scores in search_block(queries, vectors, np.frombuffer(query["query_ids"], np.int64), ids, k):
                    if own in best:
                        found, scores = (np.concatenate(x) for x in zip(best[own], (found, scores)))
                    top = _best(found, scores, k)
                    best[own] = found[top], scores[top]
        rows = [(np.full(len(found), own), found, scores) for own, (found, scores) in best.items()]
        query_id, vec_id, score = (np.concatenate(x) for x in zip(*rows)) if rows else [np.zeros(0)] * 3
        return pa.table({"query_id": query_id.astype(np.int64), "vec_id": vec_id.astype(np.int64), "score": score.astype(np.int64)})

    return run


def _parts(vectors: DataFrame, values: int, least: int) -> int:
    """How many parts of about ``values`` components the vectors make."""
    return max(least, math.ceil((vectors.agg(F.sum(F.size("embedding").cast("long"))).first()[0] or 0) / values))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` with the highest inner product per query.

    Both tables hold ``vec_id`` and ``embedding``; each component x counts as
    floor(1024 * x), so scores are whole numbers (exact below 2 ** 53). Ties go
    to the smaller ``vec_id``; a query never finds its own id, and only vectors
    of its own length. Vectors that are NULL, empty or hold NULL or non-finite
    components take no part. With fewer candidates than ``k`` all are returned.
    """
    ship_package(queries.sparkSession)

    def whole(df: DataFrame) -> DataFrame:
        return usable_vectors(df).withColumn(
            "embedding", F.transform("embedding", lambda x: F.floor(x * 1024).cast("double"))).distinct()

    parts, query_parts = _parts(vectors, PART_VALUES, LEAST_PARTS), _parts(queries, QUERY_PART_VALUES, 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    stored = (packed_blocks(whole(vectors), VECTOR_ROWS).toDF("width", "ids", "vectors")
              .withColumns({"part": F.pmod(F.xxhash64("ids"), F.lit(parts)), "query_part": every(query_parts)}))
    asked = (packed_blocks(whole(queries), QUERY_ROWS).toDF("query_width", "query_ids", "queries")
             .withColumns({"query_part": F.pmod(F.xxhash64("query_ids"), F.lit(query_parts)), "part": every(parts)}))
    found = (stored.groupBy("part", "query_part").cogroup(asked.groupBy("part", "query_part"))
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = scan_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
