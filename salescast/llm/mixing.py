"""Mix sources to target weights with exact quotas, as DataFrame operations only.

Each source's share of the words is fixed first. Its documents are hashed into
blocks of a bounded number of words; whole blocks are taken in a keyed random
order until the target is met, blocks of scarce sources several times. A
splitting tree then deals the taken blocks to the output shards: each node
draws how many blocks of every source go to its left half (a multivariate
hypergeometric draw, so the shards are as mixed as a full random permutation
would make them) until the leaves hold one shard each. Only block counts move
through the tree; documents are shuffled within their own shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.session import cut_lineage
from salescast.sources.tables import scan_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 100_000
SHARD_LEVELS = 4  # 2 ** 4 output shards
SEED = 17

WORDS = r"[^\x20\x09-\x0D]++"


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, taken three steps up where it is accurate for every n >= 0."""
    x = n + 4.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return series - F.log((n + 1.0) * (n + 2.0) * (n + 3.0))


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def _hypergeometric(population: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` from ``population`` are ``marked``: the inverse of the distribution at ``uniform``.

    Only outcomes within ten standard deviations of the mean are summed; the rest has no weight in doubles.
    """
    share = marked / F.greatest(population, F.lit(1))
    spread = 10 * F.sqrt(drawn * share * (1 - share)) + 10
    low = F.greatest(F.lit(0), drawn - (population - marked), F.floor(drawn * share - spread)).cast("long")
    high = F.least(marked, drawn, F.ceil(drawn * share + spread)).cast("long")

    def step(state: Column, k: Column) -> Column:
        chance = F.exp(_log_choose(marked, k) + _log_choose(population - marked, drawn - k)
                       - _log_choose(population, drawn))
        return F.struct((state["below"] + chance).alias("below"),
                        F.when(state["below"] < uniform, k).otherwise(state["k"]).alias("k"))

    start = F.struct(F.lit(0.0).alias("below"), low.alias("k"))
    return F.aggregate(F.sequence(low, F.greatest(low, high)), start, step, lambda state: state["k"])


def _uniform(*keys) -> Column:
    return (F.pmod(F.xxhash64(F.lit(SEED), *keys), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _split(quotas: DataFrame) -> DataFrame:
    """Replace each node of the tree by its two halves."""
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q)

    def draw(state: Column, at: Column) -> Column:
        quota = F.element_at("quotas", at)
        left = _hypergeometric(state["population"], quota, state["room"], _uniform("node", "level", at))
        return F.struct((state["population"] - quota).alias("population"), (state["room"] - left).alias("room"),
                        F.concat(state["left"], F.array(left)).alias("left"))

    start = F.struct(total.alias("population"), F.floor((total + F.col("node") % 2) / 2).alias("room"),
                     F.array().cast("array<bigint>").alias("left"))
    places = F.sequence(F.lit(1), F.size("quotas"))
    left = quotas.withColumn("left", F.aggregate(places, start, draw, lambda state: state["left"]))
    right = F.zip_with("quotas", "left", lambda q, taken: q - taken)
    return left.select("level", "node", F.posexplode(F.array("left", right)).alias("side", "half")).select(
        (F.col("level") + 1).alias("level"), (F.col("node") * 2 + F.col("side")).alias("node"),
        F.col("half").alias("quotas"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from ``(source, size)`` rows: shares by weight, none above its cap.

    Sources are weighted in code-point order with NULL last. What a cap takes
    from a source is reshared by weight; ordered by cap per weight the capped
    sources come first, which gives the final level in one pass over the
    sources (one row each).
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), rank % len(WEIGHTS) + 1)
    capped = (per_source.withColumn("number", rank.cast("long")).withColumn("weight", weight)
              .withColumn("cap", MOST_REPEATS * F.col("source_size")))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    level = capped.withColumn("level", left / F.sum("weight").over(after))
    free = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "number", "level"))
    return (level.withColumn("level", F.min(free).over(everything)["level"])
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "number", "source_size", "target"))


def mixing_plan(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_levels: int = SHARD_LEVELS) -> DataFrame:
    """Which words of each document the mix takes, and into which shards.

    Takes ``docs`` (``doc_id``, ``text``, ``source``) and returns one row
    ``(doc_id, size, source_size, target, taken, shards)`` per document.
    ``size`` counts words; NULL, empty and blank texts count 0 and are never
    taken. ``taken`` counts repeats; the taken words of a source add up to its
    target rounded, because the last document is taken in part. ``shards``
    names the shard of every copy. NULL is a source of its own. The same rows
    give the same plan in any order and partitioning.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    sizes = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size")))
    targets = cut_lineage(source_targets(sizes))
    placed = (sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
              .withColumn("block", F.pmod(F.xxhash64(F.lit(SEED), "doc_id"),
                                          F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)))))
    blocks = placed.groupBy("number", "block").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    permuted = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(SEED), "number", "block"), "block")
    passes = F.floor(F.round("target") / F.greatest("source_size", F.lit(1)))
    ahead = F.coalesce(F.sum("words").over(permuted.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = cut_lineage(
        blocks.withColumn("passes", passes)
        .withColumn("extra", F.round("target").cast("long") - F.col("passes") * F.col("source_size") - ahead)
        .withColumn("extra", F.greatest(F.lit(0), F.least("words", "extra")))
        .withColumn("copies", F.when(F.col("words") > 0, F.col("passes") + (F.col("extra") > 0).cast("long")).otherwise(0))
        .select("number", "block", "passes", "extra", "copies"))

    tickets = blocks.where("copies > 0").select(
        "number", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    quotas = (blocks.groupBy("number").agg(F.sum("copies").alias("quota"))
              .groupBy().agg(F.transform(F.array_sort(F.collect_list(F.struct("number", "quota"))),
                                         lambda x: x["quota"]).alias("quotas"))
              .select(F.lit(0).alias("level"), F.lit(0).cast("long").alias("node"), "quotas"))
    for _ in range(shard_levels):
        quotas = _split(quotas)
    bounds = (quotas.select(F.col("node").alias("shard"), F.posexplode("quotas").alias("number", "quota"))
              .groupBy("number").agg(F.array_sort(F.collect_list(F.struct("shard", "quota"))).alias("dealt")))
    turn = F.row_number().over(Window.partitionBy("number").orderBy(
        F.xxhash64(F.lit(SEED + 1), "number", "block", "copy"), "block", "copy"))
    find = F.aggregate("dealt", F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("shard")),
                       lambda s, d: F.struct((s["seen"] + d["quota"]).alias("seen"),
                                             F.when(s["seen"] < F.col("turn"), d["shard"]).otherwise(s["shard"]).alias("shard")),
                       lambda s: s["shard"])
    shards = (tickets.withColumn("turn", turn.cast("long")).join(bounds, "number")
              .groupBy("number", "block").agg(F.transform(
                  F.array_sort(F.collect_list(F.struct("copy", find.alias("shard")))), lambda x: x["shard"]).alias("shards")))

    in_block = Window.partitionBy("number", "block").orderBy(F.xxhash64(F.lit(SEED + 2), "doc_id"), "doc_id")
    ahead = F.coalesce(F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part = F.greatest(F.lit(0), F.least("size", F.col("extra") - F.col("ahead")))
    return (placed.join(blocks, ["number", "block"]).withColumn("ahead", ahead)
            .withColumn("taken", F.col("passes") * F.col("size") + part)
            .join(shards, ["number", "block"], "left")
            .select("doc_id", "size", "source_size", "target", "taken",
                    F.when(F.col("taken") > 0, F.slice("shards", F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
                    .otherwise(F.array().cast("array<bigint>")).alias("shards")))


def mixed_documents(docs: DataFrame, shard_column: str | None = None) -> DataFrame:
    """The mixed corpus: every taken document once per copy, dealt to shards and shuffled within them.

    Keeps the columns of ``docs``, whatever their names, and adds the output
    shard of each copy as ``shard_column`` if one is named. The one document
    per source that the target cuts is written whole.
    """
    plan = mixing_plan(docs).where("taken > 0").select("doc_id", F.posexplode("shards").alias("copy", "shard"))
    return (docs.select(F.struct("*").alias("row")).join(plan, F.col("row.doc_id") == F.col("doc_id"))
            .repartition("shard", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
            .sortWithinPartitions("shard", F.xxhash64(F.lit(SEED + 3), "doc_id", "copy"))
            .select("row.*", *([F.col("shard").alias(shard_column)] if shard_column else [])))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixing plan of all documents."""
    return mixing_plan(scan_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))
