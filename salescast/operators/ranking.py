"""Consecutive ranks over a whole table without funnelling it through one task.

A window with an ORDER BY but no PARTITION BY moves every row into a single
partition. Here the table is range-partitioned and sorted by the ranking keys
instead, and the sorted partitions are checkpointed to the shared folder, which
fixes their boundaries and order even if executors are lost. Spark's own row
ids on the checkpoint hold the partition and the place in it; adding the sizes
of the partitions before (one small row each) gives the rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.session import cut_lineage

_PLACE_BITS = 33  # of a row id; the bits above hold the partition


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "rank",
                      start: int = 1) -> DataFrame:
    """Add ``name`` = ``start``, ``start+1``, ... following ``order`` over the whole table."""
    numbered = cut_lineage(df.orderBy(*order)).withColumn("_row_id", F.monotonically_increasing_id())
    partition = F.shiftright("_row_id", _PLACE_BITS).cast("int")
    sizes = {r["partition"]: r["count"] for r in numbered.groupBy(partition.alias("partition")).count().collect()}
    before, running = [], start
    for number in range(max(sizes, default=0) + 1):
        before.append(running)
        running += sizes.get(number, 0)
    place = F.col("_row_id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    offset = F.element_at(F.array(*map(F.lit, before)), partition + 1)
    return numbered.withColumn(name, (offset + place).cast("long")).drop("_row_id")
