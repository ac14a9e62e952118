"""Distributed consecutive ranking against a brute-force sort."""

import random

from pyspark.sql import functions as F

from salescast.operators.ranking import global_row_number


def test_ranks_match_a_full_sort(spark):
    rng = random.Random(11)
    # Many ties on the score, broken by id, spread over several partitions.
    rows = [(i, float(rng.randint(0, 20))) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "run_id long, score double").repartition(7)
    ranked = global_row_number(df, [F.asc("score"), F.asc("run_id")], "rank").collect()
    expected = {rid: k for k, (rid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1)}
    assert {r["run_id"]: r["rank"] for r in ranked} == expected


def test_ranks_from_zero_and_empty_input(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k long")
    got = sorted((r["k"], r["idx"]) for r in global_row_number(df, ["k"], "idx", start=0).collect())
    assert got == [(1, 0), (2, 1), (3, 2)]
    empty = spark.createDataFrame([], "k long")
    assert global_row_number(empty, ["k"]).count() == 0


def test_ranks_survive_coalesce_and_union(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(101)], "k long").repartition(6)
    ranked = global_row_number(df, ["k"], "idx", start=0)
    expected = [(k, k) for k in range(101)]
    assert sorted(map(tuple, ranked.coalesce(1).collect())) == expected
    assert sorted(map(tuple, ranked.union(ranked).collect())) == sorted(expected * 2)
