"""Near-duplicate documents: b-bit MinHash candidates, links confirmed on full shingle sets.

Each document becomes a set of word shingles. Documents with equal sets form
one class and only its smallest ``doc_id`` goes on. MinHash minima are banded
into bucket keys, then only their low bits are kept, packed into longs: an XOR
and a bit count estimate the similarity of a pair after correcting for chance
agreement. Surviving pairs are confirmed on their whole sets.

Large buckets are never expanded into all pairs. Every member is first
compared with one leader per bucket; members linked to it are connected and
need no further comparison with each other. Only the members that are not
linked to the leader are compared with the rest of the bucket, in blocks of
bounded size and only until they are connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.components import connected_components
from salescast.llm.text import gram_hashes, in_slices, mix, signed, word_hashes
from salescast.session import cut_lineage, ship_package
from salescast.sources.tables import scan_table

BANDS, ROWS, LOW_BITS = 20, 4, 4
# A pair at the threshold is this many standard errors of the estimate above the cut.
SAFETY = 5.0
# Shingles per block when a bucket is compared in blocks.
BLOCK_SHINGLES = 200_000

_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _sets(texts: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    words, first = word_hashes(texts, fold_case=True)
    grams = gram_hashes(words, words_each)
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= words_each:
            yield np.unique(grams[lo:hi - words_each + 1])
        else:
            yield gram_hashes(words[lo:hi], hi - lo) if hi > lo else grams[:0]


def _minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over the set, in steps that fit the processor's cache."""
    low = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(low, (short[at:at + 1024, None] * _FACTORS).min(axis=0), out=low)
    return low


def _sketch(words_each: int):
    shifts = np.arange(0, 64, LOW_BITS, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, keys, minima = [], [], []
            for shingles in _sets(batch.column("text"), words_each):
                sizes.append(len(shingles))
                keys.append((shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64)))
                minima.append(_minima(shingles))
            low = np.array(minima).astype(np.uint64)
            bands = gram_hashes(low.ravel(), ROWS)[::ROWS].reshape(len(sizes), BANDS)
            bits = low & np.uint64((1 << LOW_BITS) - 1)
            packed = (bits.reshape(len(sizes), -1, len(shifts)) << shifts).sum(axis=2, dtype=np.uint64)
            key = np.array(keys, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(signed(key[:, 0].copy())),
                 pa.array(signed(key[:, 1].copy())), _lists(packed), _lists(bands)],
                ["doc_id", "n_shingles", "key1", "key2", "bits", "bands"])

    return run


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(signed(np.ascontiguousarray(rows).ravel())))


def _set_table(words_each: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [s.tobytes() for s in _sets(batch.column("text"), words_each)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["id", "shingles"])

    return run


def estimated_similarity(left: str, right: str) -> Column:
    """Jaccard estimate from two packed signatures, corrected for agreement by chance."""
    longs = BANDS * ROWS * LOW_BITS // 64
    agreeing = F.lit(0)
    for i in range(longs):
        differ = F.col(left)[i].bitwiseXOR(F.col(right)[i])
        for shift in (1, 2):  # gather each field of four bits in its lowest bit
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, shift))
        agreeing = agreeing + (64 // LOW_BITS) - F.bit_count(differ.bitwiseAND(F.lit(0x1111111111111111)))
    chance = 2.0 ** -LOW_BITS
    return (agreeing / (BANDS * ROWS) - chance) / (1 - chance)


def _lowest_estimate(threshold: float) -> float:
    error = (threshold * (1 - threshold) / (BANDS * ROWS)) ** 0.5
    return threshold - SAFETY * error


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """100 * |a and b| >= percent * |a or b|, on sorted distinct arrays."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _confirm(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            kept = [_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                    for x, y in zip(pairs["left_set"], pairs["right_set"])]
            yield pairs.loc[np.array(kept, dtype=bool), ["a", "b"]]

    return run


def _connect_blocks(percent: int):
    """Confirm links between the members of two blocks until their components are joined or all pairs are seen."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for rest, everyone in zip(batch["rest"], batch["everyone"]):
                root: dict[int, int] = {}

                def top(x: int) -> int:
                    while x != root.setdefault(x, x):
                        root[x] = x = root[root[x]]
                    return x

                sets = [(m["id"], m["label"], np.frombuffer(m["shingles"], np.uint64)) for m in everyone]
                for one in rest:
                    mine = np.frombuffer(one["shingles"], np.uint64)
                    for other, label, shingles in sets:
                        if top(one["label"]) != top(label) and _similar(mine, shingles, percent):
                            root[top(one["label"])] = top(label)
                            found.append((one["id"], other))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def near_duplicate_components(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id, kept)`` per document of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their sets of ``words_each``-word shingles (A-Z
    as a-z) have a Jaccard similarity of at least ``percent`` / 100. A text
    with fewer words is one shingle; NULL, empty and blank texts have none and
    are linked with nothing. ``component_id`` is the smallest ``doc_id``
    reachable through links, and that document is ``kept``. ``doc_id`` must be
    unique and not NULL; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = cut_lineage(texts.mapInArrow(
        _sketch(words_each),
        "doc_id long, n_shingles long, key1 long, key2 long, bits array<long>, bands array<long>"))
    classes = sketches.where("n_shingles > 0").groupBy("key1", "key2").agg(F.min("doc_id").alias("id"))
    members = (sketches.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
               .select(F.col("doc_id").alias("id"), "n_shingles", "bits", F.posexplode("bands").alias("band", "key")))
    buckets = members.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("total"),
        F.min(F.struct(F.xxhash64("id", "band").alias("order"), F.col("id"))).alias("leader")).where("size > 1")
    shared = cut_lineage(members.join(buckets.select("band", "key", "size", "total", F.col("leader.id").alias("leader")),
                                      ["band", "key"]))

    sets = (texts.join(shared.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
            .mapInArrow(_set_table(words_each), "id long, shingles binary"))
    sets = cut_lineage(sets)
    leaders = shared.select("leader").distinct().join(
        sketches.select(F.col("doc_id").alias("leader"), F.col("bits").alias("leader_bits")), "leader")
    pairs = (shared.where("id <> leader").join(leaders, "leader")
             .where(estimated_similarity("bits", "leader_bits") >= _lowest_estimate(percent / 100))
             .select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct())
    links = cut_lineage(
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left_set")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right_set")), "b")
        .mapInPandas(_confirm(percent), "a long, b long"))

    # Members linked to the leader of their bucket are connected; buckets with others are compared further.
    known = links.select("a", "b", F.lit(True).alias("linked"))
    with_leader = F.coalesce("linked", F.lit(False)) | (F.col("id") == F.col("leader"))
    labelled = (shared.where("size > 2").withColumns({"a": F.greatest("id", "leader"), "b": F.least("id", "leader")})
                .join(known, ["a", "b"], "left")
                .select("band", "key", "id", "leader", "total",
                        F.when(with_leader, F.col("leader")).otherwise(F.col("id")).alias("label")))
    open_buckets = labelled.where("label <> leader").select("band", "key").distinct()
    blocked = (labelled.join(open_buckets, ["band", "key"]).join(sets, "id")
               .withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("total") / BLOCK_SHINGLES))))
    member = F.collect_list(F.struct("id", "label", "shingles"))
    everyone = blocked.groupBy("band", "key", "block").agg(member.alias("everyone")).drop("block")
    rest = blocked.where("label <> leader").groupBy("band", "key", "block").agg(member.alias("rest")).drop("block")
    more = rest.join(everyone, ["band", "key"]).select("rest", "everyone").mapInPandas(
        _connect_blocks(percent), "a long, b long")

    final = connected_components(links.unionByName(more))
    by_class = (classes.join(final, F.col("id") == F.col("node"), "left")
                .select("key1", "key2", F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "key1", "key2").join(by_class, ["key1", "key2"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents on two-word shingles at 80 % similarity."""
    return near_duplicate_components(scan_table(spark, data_dir, "documents", ["doc_id", "text"]), words_each=2)
