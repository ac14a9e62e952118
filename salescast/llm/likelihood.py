"""Score documents with a language model over all segmentations into vocabulary pieces.

The probability of a word is summed over every path through its lattice with
a forward recursion, so a text is not punished for one unlucky segmentation.
The arcs are the pieces of an existing vocabulary, and for a word of the
training texts also one arc for the whole word. All weights are learned from
the training documents: whole words by their counts, pieces by their counts in
the list of distinct words, as they have to explain new ones. The share of new
words is that of words seen once. Pieces never cross a word boundary, which
lets the recursion run once per distinct word of the corpus instead of once
per occurrence.

The word table grows with the corpus and is never sent to the driver or to
every task. Documents are dealt into groups of about one shuffle partition;
each group asks for the scores of its own distinct words by a join on the word
and adds them up.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.pieces import SPACE, PieceTransducer, model_path
from salescast.llm.text import folded_words, in_slices
from salescast.session import job_dir, ship_package
from salescast.sources.tables import scan_table

GROUP_TOKENS = 2_000_000  # texts scored together; about 15 MB
LEAST_GROUPS = 8
ADDED = 0.1  # added to every count
_RAISE = 150  # powers of ten by which vanishing probabilities are lifted


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of the words of each slice; words of held-out texts come with count 0."""
    for batch in in_slices(batches, max_bytes=16 << 20):
        words, starts = folded_words(batch.column("text"))
        coded = words.dictionary_encode()
        trains = ~batch.column("held_out").fill_null(False).to_numpy(zero_copy_only=False)
        counts = np.bincount(coded.indices.to_numpy()[np.repeat(trains, np.diff(starts))], minlength=len(coded.dictionary))
        yield pa.RecordBatch.from_arrays([coded.dictionary.cast(pa.string()), pa.array(counts, pa.int64())], ["word", "count"])


def _count_pieces(transducer: PieceTransducer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(transducer.texts), dtype=np.int64)
        for batch in batches:
            pieces = np.concatenate([transducer.encode(w) for w in batch.column("word").to_pylist()] or [[]])
            totals += np.bincount(pieces.astype(np.int64), minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used])], ["piece", "count"])

    return run


class PieceLattice:
    """Arc weights and the forward recursion over all segmentations of a word."""

    def __init__(self, transducer: PieceTransducer, counts: dict[int, int], words: int, tokens: int, once: int):
        """``counts`` by piece id in a list of ``words`` distinct words; ``once`` of ``tokens`` words occur once."""
        ids = [i for i, _ in transducer.pieces.values()] + transducer.bytes
        total = sum(counts.get(i, 0) + ADDED for i in ids) + words + ADDED
        self.last = (words + ADDED) / total  # after a piece the word ends, or goes on
        self.new = (once + 1) / (tokens + 2)
        self.tokens = max(tokens, 1)
        self.weights = {p: (counts.get(i, 0) + ADDED) / total for p, (i, _) in transducer.pieces.items()}
        self.bytes = [(counts.get(i, 0) + ADDED) / total for i in transducer.bytes]
        self.reach: dict[str, int] = {}
        for p in self.weights:
            self.reach[p[:2]] = max(len(p), self.reach.get(p[:2], 0))
        self.longest = max(self.reach.values())

    def log10(self, word: str, count: int) -> float:
        """log10 of the summed weight of all paths for ``word``, which training texts hold ``count`` times."""
        text, weights, reach = SPACE + word, self.weights, self.reach
        n, lifted = len(text), 0
        ways = [0.0] * (n + 1)
        ways[0] = 1.0
        for i in range(n):
            here = ways[i]
            if here < 10.0 ** -_RAISE:  # stay in range on very long words
                for j in range(i, min(n, i + self.longest) + 1):
                    ways[j] *= 10.0 ** _RAISE
                lifted += _RAISE
                here = ways[i]
            known = False
            for j in range(i + 1, min(n, i + reach.get(text[i:i + 2], 1)) + 1):
                weight = weights.get(text[i:j])
                if weight is not None:
                    ways[j] += here * weight
                    known = known or j == i + 1
            if not known:
                for b in text[i].encode():
                    here *= self.bytes[b]
                ways[i + 1] += here
        whole = (1 - self.new) * count / self.tokens
        cut = math.log10(ways[n] * self.last * self.new) - lifted
        return math.log10(whole + 10.0 ** cut) if whole else cut


def _score_words(lattice: PieceLattice):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [*map(lattice.log10, batch.column("word").to_pylist(), batch.column("count").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("count"), pa.array(scores, pa.float64())], ["word", "count", "log10"])

    return run


def _distinct_words(group: pa.Table) -> pa.Table:
    words = folded_words(group.column("text"))[0].unique().cast(pa.string())
    return pa.table({"part": pa.array(np.full(len(words), group.column("part")[0].as_py()), pa.int64()), "word": words})


def _add_up(tokens: int, distinct: int, texts: int, end: float):
    """Sum word scores over the documents of one group."""
    below = math.log10(tokens + ADDED * (distinct + 1))

    def run(docs: pa.Table, words: pa.Table) -> pa.Table:
        counts = np.append(words.column("count").to_numpy(), texts)
        base = np.log10(counts + ADDED) - below
        scores = np.append(words.column("log10").to_numpy(), end)
        found, starts = folded_words(docs.column("text"))
        coded = found.dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=words.column("word").cast(pa.large_string()).combine_chunks())
        at = place.to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
        at = np.insert(at, starts[1:], len(counts) - 1)  # the end of each text
        starts = starts[:-1] + np.arange(docs.num_rows)
        add = lambda values: np.add.reduceat(values[at], starts) if docs.num_rows else np.zeros(0)
        return pa.table({
            "doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"),
            "n_tokens": pa.array(np.diff(np.append(starts, len(at))), pa.int64()),
            "n_known": pa.array(add((counts > 0).astype(np.int64)).astype(np.int64)),
            "train_tokens": pa.array(np.full(docs.num_rows, tokens), pa.int64()),
            "base_score": pa.array(add(base)), "score": pa.array(add(scores))})

    return run


def score_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``) under a model learned from most of them.

    Documents whose crc32 of the id as text is divisible by ten are held out;
    the others train the model. A-Z count as a-z. Each text is its words and
    one end. Returns per document ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (single words
    with 0.1 added to each count) and ``score`` (the piece model). NULL and
    empty texts are only an end. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    transducer = PieceTransducer(path or model_path())
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        held_out.alias("held_out"))
    store = job_dir(spark, "word_scores")

    counted = posixpath.join(store, "counts")
    (texts.mapInArrow(_count_words, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))
     .write.parquet(counted))
    words = spark.read.schema("word string, count long").parquet(counted)
    tokens, distinct, once = words.where("count > 0").agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("word"), F.count_if(F.col("count") == 1)).first()
    ends = texts.where("NOT held_out").count()
    # At most one row per piece of the vocabulary.
    pieces = {r["piece"]: r["count"] for r in words.where("count > 0").mapInArrow(
        _count_pieces(transducer), "piece long, count long").groupBy("piece").agg(F.sum("count").alias("count")).collect()}
    # The end token is one more known word; its training count is the number of training texts.
    total, kinds = tokens + ends, distinct + (ends > 0)
    lattice = PieceLattice(transducer, pieces, distinct, total, once)
    end = math.log10(max(ends, ADDED) / max(total, 1) * (1 - lattice.new))
    scored = words.mapInArrow(_score_words(lattice), "word string, count long, log10 double")

    groups = max(LEAST_GROUPS, math.ceil(total / GROUP_TOKENS))
    parts = texts.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("long")).repartition(groups, "part")
    asked = parts.groupBy("part").applyInArrow(_distinct_words, "part long, word string")
    answers = asked.join(scored, "word")
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        _add_up(total, kinds, ends, end),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under the piece model and the word baseline."""
    return score_documents(scan_table(spark, data_dir, "documents", ["doc_id", "text"]))
