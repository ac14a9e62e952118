"""Removal of word passages that an earlier document already holds.

The corpus is read as a de Bruijn graph: every run of 13 words (a window) is
an edge between the runs of 12 words at its ends. Looking up every edge would
shuffle one row per word, so edges travel in short paths: the windows of a
document that share their minimizer (the run of 4 words with the smallest
hash) follow each other, and equal windows always have equal minimizers, so
equal stretches of text give equal paths.

1. Each path finds its source: the first place in the corpus that holds it.
   Where different paths share a minimizer the graph branches. Only there, and
   only for the first document of each path, single edges find theirs.
2. Edges that follow each other in a document and in its source form one
   unbranched path, which compacts into a long repeated span.
3. The span is joined to the words at its source. It is cut out of the text
   only if its own words are the same.

A phrase that very many documents hold would put all its rows under one
minimizer. A frequency sketch finds such minimizers; their paths find their
source by a grouped minimum and a join, which Spark can split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.llm.text import gram_hashes, in_slices, signed, word_hashes
from salescast.session import cut_lineage, ship_package
from salescast.sources.tables import scan_table

WINDOW_WORDS = 13
MINIMIZER_WORDS = 4
FREQUENT_MINIMIZERS = 1000  # looked up apart; also bounds what is broadcast


def _leftmost_minimum(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimum of every ``width`` consecutive values and the place of its leftmost occurrence."""
    at = np.arange(len(values), dtype=np.int64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        right = values[step:] < values[:-step]
        values = np.where(right, values[step:], values[:-step])
        at = np.where(right, at[step:], at[:-step])
        reach += step
    return values, at


def _paths(window: int):
    """Compact the windows of each document into paths ``(doc_id, start, windows, minimizer, path)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            words, first = word_hashes(batch.column("text"))
            windows = np.diff(first) - window + 1
            doc = np.repeat(np.arange(len(windows)), np.diff(first))[:max(0, len(words) - window + 1)]
            inside = np.flatnonzero(np.arange(len(doc)) - first[doc] < windows[doc])
            if not len(inside):
                continue
            low, at = _leftmost_minimum(gram_hashes(words, MINIMIZER_WORDS), window - MINIMIZER_WORDS + 1)
            at, doc = at[inside], doc[inside]
            begins = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])])
            path = np.add.reduceat(gram_hashes(words, window)[inside], begins)
            start = inside[begins]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc[begins])),
                 pa.array((start - first[doc[begins]]).astype(np.int32)),
                 pa.array(np.diff(np.r_[begins, len(inside)]).astype(np.int32)),
                 pa.array(signed(low[start])), pa.array(signed(path))],
                ["doc_id", "start", "windows", "minimizer", "path"])

    return run


def _branch_windows(window: int):
    """The single windows of the paths listed in ``paths``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            words, first = word_hashes(batch.column("text"))
            grams = gram_hashes(words, window)
            docs, places = [], []
            for i, paths in enumerate(batch.column("paths").to_pylist()):
                for path in paths:
                    places.append(np.arange(path["start"], path["start"] + path["windows"]) + first[i])
                    docs.append(np.full(len(places[-1]), i))
            if places:
                place, doc = np.concatenate(places), np.concatenate(docs)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(doc)), pa.array((place - first[doc]).astype(np.int32)),
                     pa.array(signed(grams[place]))], ["doc_id", "start", "edge"])

    return run


def _digest(words: list[bytes]) -> bytes:
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


def _source_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the words at every place listed in ``places``."""
    for batch in in_slices(batches):
        found = []
        for doc, text, places in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "places"))):
            words = text.encode().split()
            found += [(doc, at["source_start"], at["length"],
                       _digest(words[at["source_start"]:at["source_start"] + at["length"]])) for at in places]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
            ["source_doc", "source_start", "length", "words"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the words of every listed span that equals its source."""
    for batch in in_slices(batches):
        sizes, removed, texts, digests = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or "").encode().split()
            sizes.append(len(words))
            covered = np.zeros(len(words), dtype=bool)
            for span in spans.as_py() or []:
                place = slice(span["start"], span["start"] + span["length"])
                covered[place] |= _digest(words[place]) == span["words"]
            if covered.any():
                words = list(compress(words, ~covered))
            removed.append(sizes[-1] - len(words))
            kept = b" ".join(words)
            texts.append(kept)
            digests.append(hashlib.sha256(kept).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests)],
            ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])


def _with_source(rows: DataFrame, *key: str) -> DataFrame:
    """Add the first place that holds the same ``key``, in the order of documents and words."""
    alike = Window.partitionBy(*key).orderBy("doc_id", "start")
    return rows.withColumns({"source_doc": F.first("doc_id").over(alike), "source_start": F.first("start").over(alike)})


def _with_source_by_join(rows: DataFrame, *key: str) -> DataFrame:
    """The same for keys that very many rows share: their rows are never gathered in one task."""
    # Joined on the complement of the key, the minima are shuffled once more. Adaptive execution splits a
    # frequent key only where both sides of the join come straight from a shuffle.
    first = (rows.groupBy(*key).agg(F.min(F.struct("doc_id", "start")).alias("source"))
             .select(*(F.bitwise_not(k).alias(f"not_{k}") for k in key),
                     F.col("source.doc_id").alias("source_doc"), F.col("source.start").alias("source_start")))
    other = [f"not_{k}" for k in key]
    return rows.withColumns({f"not_{k}": F.bitwise_not(k) for k in key}).join(first, other).drop(*other)


def _branching_paths(paths: DataFrame) -> DataFrame:
    """Sources of the paths whose minimizer several documents hold, and whether different paths meet there."""
    around = Window.partitionBy("minimizer")
    return (_with_source(paths, "minimizer", "path")
            .withColumns({"shared": F.min("doc_id").over(around) < F.max("doc_id").over(around),
                          "branches": F.min("path").over(around) < F.max("path").over(around)})
            .where("shared"))


def _frequent_branching_paths(paths: DataFrame) -> DataFrame:
    """The same for few, very frequent minimizers."""
    around = paths.groupBy("minimizer").agg((F.min("path") < F.max("path")).alias("branches"))
    return _with_source_by_join(paths, "minimizer", "path").join(F.broadcast(around), "minimizer")


def _repeated(texts: DataFrame, paths: DataFrame, with_source: Callable[..., DataFrame], window: int) -> DataFrame:
    """Paths, and single edges of branching paths, that an earlier document holds."""
    branching = (paths.where("branches AND source_doc = doc_id")
                 .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("paths")))
    edges = texts.join(branching, "doc_id").mapInArrow(_branch_windows(window), "doc_id long, start int, edge long")
    place = ["doc_id", "start", "windows", "source_doc", "source_start"]
    return (paths.select(place).unionByName(with_source(edges, "edge").withColumn("windows", F.lit(1)).select(place))
            .where("source_doc < doc_id"))


def _long_spans(repeated: DataFrame, window: int) -> DataFrame:
    """Compact repeated edges and paths that follow each other both in their document and in its source."""
    line = Window.partitionBy("doc_id").orderBy("start")
    shift = F.col("start") - F.col("source_start")
    follows = ((F.lag("source_doc").over(line) == F.col("source_doc")) & (F.lag(shift).over(line) == shift)
               & (F.lag(F.col("start") + F.col("windows")).over(line) == F.col("start")))
    return (repeated.withColumn("begins", F.when(follows, 0).otherwise(1))
            .withColumn("span", F.sum("begins").over(line)).groupBy("doc_id", "span")
            .agg(F.min("start").alias("start"), (F.sum("windows") + window - 1).cast("int").alias("length"),
                 F.min("source_doc").alias("source_doc"), F.min("source_start").alias("source_start"))
            .drop("span"))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS,
                              frequent: int = FREQUENT_MINIMIZERS) -> DataFrame:
    """Cut from each text every word covered by a ``window``-word run that also starts in a document with a smaller id.

    Returns ``(doc_id, n_words, n_removed, kept_text, kept_sha256)`` per
    document of ``docs`` (``doc_id`` unique and not NULL, ``text``); kept words
    are joined by one space. Runs are judged on the input texts, not on what is
    left of them; repeats within one document stay. NULL, empty and shorter
    texts lose nothing. Other columns are ignored. ``frequent`` is the number
    of minimizers looked up apart; it changes the speed, not the result.
    """
    ship_package(docs.sparkSession)
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .where("doc_id IS NOT NULL"))
    layout = "doc_id long, start int, windows int, minimizer long, path long"
    scanned = rows.mapInArrow(_paths(window), layout)
    top = scanned.agg(F.expr(f"approx_top_k(minimizer, {frequent}, {10 * frequent})")).first()[0]
    is_frequent = F.col("minimizer").isin([entry["item"] for entry in top or []])

    # One shuffle of the texts serves the path scan and all joins.
    texts = rows.repartition("doc_id")
    paths = _branching_paths(texts.mapInArrow(_paths(window), layout).where(~is_frequent))
    frequent_paths = _frequent_branching_paths(cut_lineage(scanned.where(is_frequent)))
    # Equal edges have equal minimizers, so a frequent edge always lies on a path of a frequent minimizer.
    repeated = (_repeated(texts, paths, _with_source, window)
                .unionByName(_repeated(texts, frequent_paths, _with_source_by_join, window)).repartition("doc_id"))
    spans = _long_spans(repeated, window)
    places = (spans.groupBy(F.col("source_doc").alias("doc_id"))
              .agg(F.collect_set(F.struct("source_start", "length")).alias("places")))
    sources = texts.join(places, "doc_id").mapInArrow(
        _source_words, "source_doc long, source_start int, length int, words binary")
    checked = (spans.join(sources, ["source_doc", "source_start", "length"])
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "words")).alias("spans")))
    return texts.join(checked, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words kept and removed per document, with a digest of the kept text."""
    docs = scan_table(spark, data_dir, "documents", ["doc_id", "text"])
    return without_repeated_passages(docs).drop("kept_text")
