"""Near-duplicate embeddings through one small-world graph per shard.

Vectors are hashed into shards and each shard is indexed by a hierarchical
navigable small-world graph. Each of its vectors is then searched for from a
point near it: the first beam is widened until nearly all are found, and queries
are compared with the rest directly. Every vector then queries every shard. A beam that
comes back full of links is widened until it also holds vectors below the
threshold, and a brute-force audit of a few queries per block and shard widens
the beam of the whole block until its recall is met. Queries that need more than
the widest beam are compared with the whole shard. Links are confirmed in double
precision.

Copies of one vector are indexed once and counted with their number. A shard
first connects its own vectors. Two shards then report, besides the number of
links of each vector, only which of their groups are linked, so a group of near
copies never turns into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.components import connected_components
from salescast.llm.small_world import SmallWorldGraph
from salescast.llm.vectors import usable_vectors
from salescast.session import cut_lineage, ship_package
from salescast.sources.tables import scan_table

THRESHOLD = 0.95
LEAST_SHARDS, SHARD_BYTES = 8, 100 << 20
QUERY_ROWS = 1024
LEAST_PARTS, SHARDS_PER_PART = 4, 4  # the queries of so many shards meet an index in one task
FIRST_BEAM, WIDEST_BEAM = 16, 256
AUDITED, LEAST_RECALL = 8, 0.99
_COMPARED_ROWS = 2048


def _nearby(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Unit vectors at about the given cosine from ``vectors``, in random directions."""
    aside = np.random.default_rng(len(vectors)).standard_normal(vectors.shape)
    aside -= np.einsum("nd,nd->n", aside, vectors)[:, None] * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    moved = cosine * vectors + math.sqrt(max(0.0, 1 - cosine * cosine)) * aside
    return moved / np.linalg.norm(moved, axis=1, keepdims=True)


def reliable_beam(graph: SmallWorldGraph, exact: np.ndarray, threshold: float) -> tuple[int, np.ndarray]:
    """A beam that finds nearly every vector from a point near it, and the row numbers of those it misses.

    A beam full of links counts as found, as it is widened when it comes up in a query.
    """
    left, beam = np.arange(len(exact)), FIRST_BEAM
    while beam < len(exact) and beam <= WIDEST_BEAM:
        missed = []
        for start in range(0, len(left), QUERY_ROWS):
            rows = left[start:start + QUERY_ROWS]
            ids, scores = graph.search(_nearby(exact[rows], (1 + threshold) / 2), beam)
            missed.append(rows[~(ids == rows[:, None]).any(axis=1) & (scores[:, -1] < threshold - 1e-5)])
        left = np.concatenate(missed)
        if len(left) <= (1 - LEAST_RECALL) * len(exact):
            return beam, left
        beam *= 4
    return beam, np.zeros(0, np.int64)


def _compared(queries: np.ndarray, exact: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers ``(query, vector)`` of all pairs whose product reaches ``threshold``, a bounded number at a time."""
    for start in range(0, len(exact), _COMPARED_ROWS):
        query, vector = np.nonzero(queries @ exact[start:start + _COMPARED_ROWS].T >= threshold)
        yield query, vector + start


def linked_pairs(graph: SmallWorldGraph, exact: np.ndarray, queries: np.ndarray, threshold: float,
                 beam: int, missed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers ``(query, vector)`` of all pairs found with a cosine of at least ``threshold``, each once.

    They come a bounded number at a time. ``beam`` and ``missed`` are those of ``reliable_beam``.
    """
    near = threshold - 1e-5  # single precision decides only who is looked at
    reached = np.ones(len(exact), dtype=bool)
    reached[missed] = False
    for query, place in _compared(queries, exact[missed], threshold):
        yield query, missed[place]
    left = np.arange(len(queries))
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    truth = (queries[audited] @ exact.T >= threshold) & reached
    while len(left):
        if beam > WIDEST_BEAM or beam >= len(exact):
            for query, vector in _compared(queries[left], exact, threshold):
                yield left[query[reached[vector]]], vector[reached[vector]]
            return
        ids, scores = graph.search(queries[left], beam)
        row, place = np.nonzero((scores >= near) & (ids >= 0) & reached[ids])
        got = {(int(left[r]), int(ids[r, p])) for r, p in zip(row, place)} if truth.any() else set()
        full = scores[:, -1] >= near
        checked = [i for i, q in enumerate(audited) if q in set(left[~full])]
        wanted = [(int(audited[i]), int(v)) for i in checked for v in np.flatnonzero(truth[i])]
        if sum(w in got for w in wanted) < LEAST_RECALL * len(wanted):
            beam *= 4
            continue
        done = ~full[row]
        query, vector = left[row[done]], ids[row[done], place[done]]
        sure = np.einsum("nd,nd->n", queries[query], exact[vector]) >= threshold
        yield query[sure], vector[sure]
        left, beam = left[full], beam * 4


def joined_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (the smallest row of each row's group) after linking the rows ``a`` with the rows ``b``."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low < high
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        group = group.copy()
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group = group[group]


_INDEX = ("shard long, width int, ids binary, exact binary, copies binary, graph binary, beam long, missed binary, "
          "links binary, heads binary")


def _build_index(rows: pa.Table, threshold: float) -> pa.Table:
    """The index of one shard, with the links inside it: their number by vector and the id that heads its group."""
    exact = rows.column("unit").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    ids, copies = (rows.column(c).to_numpy() for c in ("vec_id", "copies"))
    graph = SmallWorldGraph.build(exact)
    beam, missed = reliable_beam(graph, exact, threshold)
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(ids), QUERY_ROWS):
        own = links[start:start + QUERY_ROWS]
        for query, vector in linked_pairs(graph, exact, exact[start:start + QUERY_ROWS], threshold, beam, missed):
            other = query + start != vector
            query, vector = query[other], vector[other]
            own += np.bincount(query, weights=copies[vector], minlength=len(own)).astype(np.int64)
            group = joined_groups(group, query + start, vector)
    packed = {"ids": ids, "exact": exact, "copies": copies, "missed": missed.astype(np.int64), "links": links, "heads": ids[group]}
    return pa.table({"shard": rows.column("shard")[:1], "width": pa.array([exact.shape[1]], pa.int32()),
                     "beam": pa.array([beam], pa.int64()), "graph": pa.array([graph.to_bytes()], pa.binary()),
                     **{name: pa.array([values.tobytes()], pa.binary()) for name, values in packed.items()}}
                    ).select([column.split()[0] for column in _INDEX.split(", ")])


def _unpacked(rows: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    """One row at a time, binary columns as arrays on the received memory."""
    for at in range(rows.num_rows):
        row = {name: rows.column(name)[at] for name in rows.schema.names}
        yield {name: value.as_py() if not pa.types.is_binary(value.type) else value.as_buffer() if name == "graph"
               else np.frombuffer(value.as_buffer(), np.float64 if name == "exact" else np.int64) for name, value in row.items()}


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the vectors of each shard into blocks of queries."""
    for batch in batches:
        for index in _unpacked(batch):
            width = index["width"]
            for start in range(0, len(index["ids"]), QUERY_ROWS):
                end = start + QUERY_ROWS
                yield pa.RecordBatch.from_arrays(
                    [pa.array([index["shard"]], pa.int64()), pa.array([width], pa.int32()),
                     *[pa.array([index[name][start:end].tobytes()], pa.binary()) for name in ("ids", "links", "heads")],
                     pa.array([index["exact"][start * width:end * width].tobytes()], pa.binary())],
                    ["from_shard", "width", "ids", "links", "heads", "exact"])


def _spanning(links: np.ndarray) -> np.ndarray:
    """As few of the links (rows of two ids) as connect the same vectors."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while x != root.setdefault(x, x):
            root[x] = x = root[root[x]]
        return x

    kept = []
    for x, y in links.tolist():
        p, q = top(x), top(y)
        if p != q:
            root[p] = q
            kept.append((x, y))
    return np.array(kept, np.int64).reshape(-1, 2)


def _query_shard(threshold: float):
    def run(indexes: pa.Table, asked: pa.Table) -> pa.Table:
        linked, links, heads = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
        for index in _unpacked(indexes):
            exact = index["exact"].reshape(-1, index["width"])
            graph = SmallWorldGraph.from_bytes(index["graph"], exact)
            for block in _unpacked(asked):
                if block["width"] != index["width"]:
                    continue
                if block["from_shard"] == index["shard"]:
                    count, met = block["links"], [np.stack([block["ids"], block["heads"]], axis=1)]
                else:
                    count, met = np.zeros(len(block["ids"]), np.int64), []
                    queries = block["exact"].reshape(-1, index["width"])
                    for query, vector in linked_pairs(graph, exact, queries, threshold, index["beam"], index["missed"]):
                        count += np.bincount(query, weights=index["copies"][vector], minlength=len(count)).astype(np.int64)
                        met.append(np.unique(np.stack([block["heads"][query], index["heads"][vector]], axis=1), axis=0))
                linked.append(block["ids"][count > 0])
                links.append(count[count > 0])
                heads += met
        linked, links, joins = np.concatenate(linked), np.concatenate(links), _spanning(np.concatenate(heads))
        return pa.table({"a": np.concatenate([linked, joins[:, 0]]),
                         "b": pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(joins[:, 1])]),
                         "links": np.concatenate([links, np.zeros(len(joins), np.int64)])})

    return run


def embedding_components(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other vectors with a cosine of at least
    ``threshold``, ``component_id`` is the smallest ``vec_id`` reachable by
    links and that vector is ``kept``. Vectors that are NULL, empty, zero or
    hold NULL or non-finite components are linked with nothing, as are vectors
    of different lengths. ``vec_id`` must be unique; other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    usable = (usable_vectors(vectors).withColumn("length", length).where("length > 0")
              .withColumn("unit", F.transform("embedding", lambda x: x / F.col("length")))
              .withColumns({"key1": F.xxhash64("embedding"), "key2": F.xxhash64(F.lit(1), "embedding")})
              .select("vec_id", "width", "unit", "key1", "key2"))
    usable = cut_lineage(usable)
    classes = cut_lineage(usable.groupBy("key1", "key2").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min("width").alias("width")))
    single = usable.join(classes.select(F.col("id").alias("vec_id"), "copies"), "vec_id")
    size = 8 * (classes.agg(F.sum("width")).first()[0] or 0)
    shards = max(LEAST_SHARDS, math.ceil(size / SHARD_BYTES))
    parts = max(LEAST_PARTS, math.ceil(shards / SHARDS_PER_PART))
    indexes = cut_lineage(
        single.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy("shard", "width")
        .applyInArrow(lambda rows: _build_index(rows, threshold), _INDEX))
    queries = indexes.select("shard", "width", "ids", "links", "heads", "exact").mapInArrow(
        _query_blocks, "from_shard long, width int, ids binary, links binary, heads binary, exact binary")
    # Each index meets the queries in parts, so no task holds them all.
    placed = indexes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")))
    asked = queries.withColumns({
        "part": F.col("from_shard") % parts,
        "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"))})
    found = cut_lineage(placed.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInArrow(
        _query_shard(threshold), "a long, b long, links long"))

    links = found.where("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("b IS NOT NULL"))
    by_class = (classes.join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left")
                .select("key1", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")))
    linked = usable.join(by_class, ["key1", "key2"]).select("vec_id", "n_links", "component_id")
    every = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    return (every.join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return embedding_components(scan_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
