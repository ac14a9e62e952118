"""Language of documents and web pages by fusing several kinds of evidence.

The posterior of each language multiplies

* the likelihood of the text under byte trigram counts per language, gathered
  from all texts with a declared language;
* the language that the markup or the table declares, which is right most of
  the time;
* a prior of the host. Host counts are smoothed towards those of its address
  suffix and these towards all texts, so a host with few pages leans on the
  suffix and a large one on itself. All counts are grouped aggregations.

Any other language, and text in none, is a class of its own. It explains a text
as well as the counts of a language explain one half-way between its own texts
and those of the nearest other language, so it wins what lies further off.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.text import in_slices, utf8_buffer
from salescast.session import cut_lineage, ship_package
from salescast.sources.tables import scan_table

LANGUAGES = ("de", "en", "es", "fr")
DECLARED_RIGHT = 0.9  # chance that a declared language is the text's
HOST_WEIGHT = 10.0  # texts that the wider prior counts for in a narrower one
COUNTED_TRIGRAMS = 50  # trigrams overlap, so a text's evidence stops growing here
LEAST_PROBABILITY = 0.5
OTHER_SHARE = 0.01  # of texts in no known language, before their evidence
_BUCKETS_LOG2 = 13
_BYTES_AT_ONCE = 1 << 18  # of text; the work arrays take about 25 times as much

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[:65] = _FOLDED[91:97] = _FOLDED[123:128] = 32  # digits and punctuation only end words
_FOLDED[65:91] += 32
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Buckets of all trigrams that begin with a letter, a block of bytes at a time.

    Yields the buckets, the row of each counted from the block's first row, and that row's number.
    """
    data, offsets = utf8_buffer(texts)
    for start in range(0, len(data) - 2, _BYTES_AT_ONCE):
        piece = data[start:start + _BYTES_AT_ONCE + 2]
        b = _FOLDED[piece]
        bucket = b[:-2] | (b[1:-1] << np.uint32(8)) | (b[2:] << np.uint32(16))
        bucket *= np.uint32(2654435761)
        bucket >>= np.uint32(32 - _BUCKETS_LOG2)
        first = int(np.searchsorted(offsets, start, side="right")) - 1
        last = int(np.searchsorted(offsets, start + len(bucket), side="left"))
        ends = np.clip(offsets[first + 1:last + 1] - start, 0, len(bucket) + 2)
        used = _IS_LETTER[piece[:-2]]
        for short in (1, 2):  # trigrams never cross from one text to the next
            used[(ends - short)[(ends >= short) & (ends - short < len(used))]] = False
        sizes = np.diff(np.minimum(ends, len(bucket)), prepend=0)
        yield bucket[used], np.repeat(np.arange(last - first, dtype=np.int32), sizes)[used], first


def _count(languages: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages) + 1) << _BUCKETS_LOG2, dtype=np.int64)
        number = {name: i for i, name in enumerate(languages)}
        for batch in in_slices(batches, max_bytes=_BYTES_AT_ONCE):
            code = np.array([number.get(x, len(languages)) for x in batch.column("declared").to_pylist()], dtype=np.uint32)
            for bucket, row, first in _trigrams(batch.column("text")):
                counts += np.bincount((code[first:][row] << np.uint32(_BUCKETS_LOG2)) + bucket, minlength=len(counts))
        used = np.flatnonzero(counts[:len(languages) << _BUCKETS_LOG2])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "count"])

    return run


def _likelihoods(weights: np.ndarray):
    """Mean log likelihood per trigram and language, times the trigrams that count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, max_bytes=_BYTES_AT_ONCE):
            n = np.zeros(batch.num_rows, dtype=np.int64)
            sums = np.zeros((batch.num_rows, len(weights)))
            for bucket, row, first in _trigrams(batch.column("text")):
                if len(row):
                    rows = slice(first, first + int(row[-1]) + 1)
                    n[rows] += np.bincount(row)
                    for i, w in enumerate(weights):
                        sums[rows, i] += np.bincount(row, weights=w[bucket])
            scaled = sums * (np.minimum(n, COUNTED_TRIGRAMS) / np.maximum(n, 1))[:, None]
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(n, pa.int64()),
                 pa.FixedSizeListArray.from_arrays(pa.array(scaled.ravel()), len(weights)).cast(pa.list_(pa.float64()))],
                [*kept.schema.names, "trigrams", "text_log"])

    return run


def _best(scores: Column, languages: Sequence[str]) -> Column:
    """The language with the highest score, the first one on ties."""
    return F.element_at(F.array(*map(F.lit, languages)), F.array_position(scores, F.array_max(scores)).cast("int"))


def _bounds(scored: DataFrame, languages: Sequence[str]) -> list[float]:
    """Mean log likelihood per trigram and language below which a text is rather in no known language."""
    counted = F.least("trigrams", F.lit(COUNTED_TRIGRAMS))
    means = [F.avg(F.col("text_log")[i] / counted) for i in range(len(languages))]
    rows = (scored.where((F.col("trigrams") > 0) & (F.col("declared") == _best(F.col("text_log"), languages)))
            .groupBy("declared").agg(F.array(*means).alias("means")).collect())  # one row per language
    typical, by_chance = {row["declared"]: row["means"] for row in rows}, -_BUCKETS_LOG2 * math.log(2)
    return [(typical[name][i] + max([m[i] for other, m in typical.items() if other != name], default=by_chance)) / 2
            if name in typical else by_chance for i, name in enumerate(languages)]


def identify_languages(records: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Add ``language``, ``probability`` and ``accepted`` to ``records`` and drop their ``text``.

    ``records`` hold ``text``, ``declared`` (a language code), ``host`` and
    ``suffix`` beside any key columns; each may be NULL and then says nothing.
    A record is accepted when its text has letters and one language reaches
    half of the probability, against the others and against no known language
    at all; ``language`` is the likeliest known one in any case. Texts without a trigram are judged by their
    declaration and host alone, and rejected.
    """
    ship_package(records.sparkSession)
    tidy = records.withColumn("declared", F.lower(F.substring(F.trim("declared"), 1, 2)))
    # At most one row per language and bucket.
    cells = tidy.select("text", "declared").mapInArrow(_count(languages), "cell long, count long").groupBy("cell").agg(
        F.sum("count").alias("count")).toPandas()
    counts = np.full(len(languages) << _BUCKETS_LOG2, 0.5)
    counts[cells["cell"].to_numpy(dtype=np.int64)] += cells["count"].to_numpy(dtype=np.float64)
    counts = counts.reshape(len(languages), -1)
    weights = np.log(counts / counts.sum(axis=1, keepdims=True))

    kept = [f for f in tidy.schema.fields if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", trigrams long, text_log array<double>"
    scored = cut_lineage(tidy.select(*[F.col(f"`{f.name}`") for f in kept], "text").mapInArrow(_likelihoods(weights), schema))

    guess = scored.where("trigrams > 0").withColumn("guess", _best(F.col("text_log"), languages))
    tally = [F.count_if(F.col("guess") == name).cast("double") for name in languages]
    hosts = guess.groupBy("suffix", "host").agg(F.array(*tally).alias("host_counts"))
    add = [F.sum(F.col("host_counts")[i]) for i in range(len(languages))]
    suffixes = hosts.groupBy("suffix").agg(F.array(*add).alias("suffix_counts"))
    everywhere = hosts.agg(F.array(*[F.coalesce(a, F.lit(0.0)) for a in add]).alias("all_counts"))

    def smoothed(narrow: str, wide: Column) -> Column:
        total = F.aggregate(narrow, F.lit(0.0), lambda s, x: s + x)
        return F.zip_with(narrow, wide, lambda n, w: (n + HOST_WEIGHT * w) / (total + HOST_WEIGHT))

    flat = F.array(*[F.lit(1 / len(languages))] * len(languages))
    priors = (hosts.join(suffixes, hosts["suffix"].eqNullSafe(suffixes["suffix"])).drop(suffixes["suffix"]).crossJoin(everywhere)
              .withColumn("prior", smoothed("all_counts", flat)).withColumn("prior", smoothed("suffix_counts", F.col("prior")))
              .withColumn("prior", smoothed("host_counts", F.col("prior")))
              .select(F.col("suffix").alias("of_suffix"), F.col("host").alias("of_host"), "prior"))
    said = F.array(*[F.when(F.col("declared") == name, math.log(DECLARED_RIGHT)).when(
        F.col("declared").isin(*languages), math.log((1 - DECLARED_RIGHT) / (len(languages) - 1))).otherwise(0.0) for name in languages])
    total = F.zip_with(F.zip_with("text_log", said, lambda a, b: a + b), F.coalesce("prior", flat), lambda a, p: a + F.log(p))
    bound = F.element_at(F.array(*map(F.lit, _bounds(scored, languages))), F.array_position("text_log", F.array_max("text_log")).cast("int"))
    foreign = (F.when(F.col("declared").isin(*languages), math.log(1 - DECLARED_RIGHT))
               .when(F.col("declared") != "", math.log(DECLARED_RIGHT / (1 - DECLARED_RIGHT))).otherwise(0.0))
    other = F.least("trigrams", F.lit(COUNTED_TRIGRAMS)) * bound + foreign + math.log(OTHER_SHARE)
    top = F.array_max("log_posterior")
    chance = 1 / F.aggregate("log_posterior", F.exp(other - top), lambda s, x: s + F.exp(x - top))
    return (scored.join(priors, F.col("suffix").eqNullSafe(F.col("of_suffix")) & F.col("host").eqNullSafe(F.col("of_host")), "left")
            .withColumn("log_posterior", total)
            .withColumn("language", _best(F.col("log_posterior"), languages)).withColumn("probability", chance)
            .withColumn("accepted", (F.col("trigrams") > 0) & (F.col("probability") >= LEAST_PROBABILITY))
            .select(*[F.col(f"`{f.name}`") for f in kept], "language", "probability", "accepted"))


def document_records(docs: DataFrame) -> DataFrame:
    """Documents as language records; their source stands for the host."""
    return docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"),
                       F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))


def page_records(pages: DataFrame) -> DataFrame:
    """Web pages as language records: visible text, declared markup language, host and address suffix."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&[a-z0-9#]+;", " ")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select(F.lit(None).cast("long").alias("doc_id"), "page_id", visible.alias("text"),
                        F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]{2})", 1).alias("declared"),
                        host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document and every web page."""
    docs = document_records(scan_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"]))
    pages = page_records(scan_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return identify_languages(docs.unionByName(pages)).select(
        "doc_id", "page_id", "declared", "language", "probability", "accepted")


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``) with an accepted language, which becomes ``lang``."""
    found = identify_languages(document_records(docs)).where("accepted").select("doc_id", "language")
    return docs.select(F.struct("*").alias("row")).join(found, F.col("row.doc_id") == F.col("doc_id")).select(
        *[F.col("language").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])
