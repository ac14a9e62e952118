"""Audit of order lines added on a later day than their order's date, as lines stream in.

Per block of consecutive order ids, the state store keeps each order's
earliest date and the (product, added_at) of its lines. The state function emits signed rows:
+1 when a line is late for the order's current date, and, when a correction
moves the order's date, -1 for the rows emitted against the old date plus
+1 for the rows late against the new one. Each micro-batch's signed rows
are written under their batch id (a replay rewrites the same folder); the
audit is their sum, with one row per late line copy.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salescast.session import ship_package
from salescast.sources import store
from salescast.streaming.common import checkpoint, dealt_by_order, run_until_drained, stream_root, table_stream

SIGNED_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("day", T.IntegerType()), T.StructField("added_us", T.LongType()),
    T.StructField("added_day", T.IntegerType()), T.StructField("sign", T.IntegerType())])

# Orders are kept in blocks of consecutive ids (see the daily sales stream):
# one state row per block holds its orders' dates and its lines as arrays.
BLOCK_SIZE = 1024
NO_DAY = -(2 ** 31)
_ORDER_COLUMNS = ["order_id", "day"]
_LINE_COLUMNS = ["line_order_id", "product_id", "added_us", "added_day"]
STATE_SCHEMA = T.StructType(
    [T.StructField("order_id", T.ArrayType(T.LongType(), False)),
     T.StructField("day", T.ArrayType(T.IntegerType(), False)),
     T.StructField("line_order_id", T.ArrayType(T.LongType(), False)),
     T.StructField("product_id", T.ArrayType(T.LongType(), False)),
     T.StructField("added_us", T.ArrayType(T.LongType(), False)),
     T.StructField("added_day", T.ArrayType(T.IntegerType(), False))])


def _signed(lines: pd.DataFrame, orders: pd.DataFrame, day_col: str, sign: int) -> pd.DataFrame:
    """Lines of ``orders`` added after the order's ``day_col``, as signed rows against that day."""
    joined = lines.merge(orders[["order_id", day_col]], left_on="line_order_id", right_on="order_id")
    late = joined[joined["added_day"] > joined[day_col]]
    return pd.DataFrame({"order_id": late["order_id"].to_numpy(), "product_id": late["product_id"].to_numpy(),
                         "day": late[day_col].to_numpy(), "added_us": late["added_us"].to_numpy(),
                         "added_day": late["added_day"].to_numpy(), "sign": sign})


def _signed_rows(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    events = pd.concat(list(batches), ignore_index=True)
    if state.exists:
        values = [list(v) for v in state.get]
        orders = pd.DataFrame(dict(zip(_ORDER_COLUMNS, values[:2])))
        lines = pd.DataFrame(dict(zip(_LINE_COLUMNS, values[2:])))
    else:
        orders = pd.DataFrame({"order_id": pd.Series(dtype="int64"), "day": pd.Series(dtype="int64")})
        lines = pd.DataFrame({c: pd.Series(dtype="int64") for c in _LINE_COLUMNS})
    is_head = events["kind"].to_numpy() == "h"
    head_day = events[is_head].dropna(subset=["day"]).groupby("order_id")["day"].min()
    new_lines = events[~is_head & events["added_us"].notna()]
    new_lines = pd.DataFrame({"line_order_id": new_lines["order_id"].to_numpy("int64"),
                              "product_id": new_lines["product_id"].to_numpy("int64"),
                              "added_us": new_lines["added_us"].to_numpy("int64"),
                              "added_day": new_lines["added_day"].to_numpy("int64")})
    known = orders.set_index("order_id")["day"]
    touched = pd.Index(head_day.index).union(pd.Index(new_lines["line_order_id"].unique()))
    old = known.reindex(touched).fillna(NO_DAY).to_numpy("int64")
    batch_day = head_day.reindex(touched).fillna(NO_DAY).to_numpy("int64")
    new = np.where(old == NO_DAY, batch_day, np.where(batch_day == NO_DAY, old, np.minimum(old, batch_day)))
    frame = pd.DataFrame({"order_id": touched.to_numpy("int64"), "old": old, "new": new})
    moved = frame["old"] != frame["new"]
    parts = [
        _signed(lines, frame[moved & (frame["old"] != NO_DAY)], "old", -1),
        _signed(pd.concat([lines, new_lines]), frame[moved & (frame["new"] != NO_DAY)], "new", 1),
        _signed(new_lines, frame[~moved & (frame["new"] != NO_DAY)], "new", 1),
    ]
    dated = frame[frame["new"] != NO_DAY]
    orders = pd.concat([orders[~orders["order_id"].isin(dated["order_id"])],
                        pd.DataFrame({"order_id": dated["order_id"], "day": dated["new"]})])
    lines = pd.concat([lines, new_lines], ignore_index=True)
    state.update(tuple([orders[c].to_numpy("int64").tolist() for c in _ORDER_COLUMNS]
                       + [lines[c].to_numpy("int64").tolist() for c in _LINE_COLUMNS]))
    out = pd.concat(parts, ignore_index=True)
    if len(out):
        yield out.astype({"order_id": "int64", "product_id": "int64", "day": "int32", "added_us": "int64",
                          "added_day": "int32", "sign": "int32"})


def local_micros(time: str) -> Column:
    """Microseconds since 1970 on the clock that wrote ``time``, whatever the session's time zone."""
    of_day = F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), F.col(time))
    return F.unix_date(F.to_date(time)).cast("long") * 86_400_000_000 + (of_day * 1_000_000).cast("long")


def late_line_signs(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Signed late-line rows from the header and line streams."""
    h = headers.select("order_id", F.lit("h").alias("kind"), F.unix_date("order_date").alias("day"),
                       F.lit(None).cast("bigint").alias("product_id"),
                       F.lit(None).cast("bigint").alias("added_us"),
                       F.lit(None).cast("int").alias("added_day"))
    # added_us only carries the time through the state and back; lateness uses the calendar day.
    ln = lines.select("order_id", F.lit("l").alias("kind"), F.lit(None).cast("int").alias("day"),
                      "product_id", local_micros("added_at").alias("added_us"),
                      F.unix_date(F.to_date("added_at")).alias("added_day"))
    blocks = h.unionByName(ln).withColumn("block", F.call_function("div", F.col("order_id"), F.lit(BLOCK_SIZE)))
    return blocks.groupBy("block").applyInPandasWithState(
        _signed_rows, SIGNED_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def audit_from_signs(signs: DataFrame) -> DataFrame:
    """Sum signed rows into the audit: one row per late line copy, with days late."""
    net = (signs.groupBy("order_id", "product_id", "day", "added_us", "added_day")
           .agg(F.sum("sign").alias("copies")).where(F.col("copies") > 0))
    rows = net.select("*", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_one"))
    seconds = (F.col("added_us").cast("decimal(20, 0)") / 1_000_000).cast("decimal(18, 6)")
    added = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    order_date = F.date_from_unix_date("day")
    return rows.select("order_id", "product_id", order_date.alias("order_date"), added.alias("added_at"),
                       (F.col("added_day") - F.col("day")).cast("int").alias("days_late"))


def stream_late_line_audit(spark: SparkSession, data_dir: str, target: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Flag order lines added on a later day than their order's date, over the whole stream."""
    root = stream_root(spark, "late_line_audit", data_dir, target)
    ship_package(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    headers = table_stream(spark, data_dir, "order_headers", max_files_per_trigger)
    lines = table_stream(spark, data_dir, "order_lines", max_files_per_trigger)
    signs_root = posixpath.join(root, "signed")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(signs_root, f"batch={batch_id}"))

    with dealt_by_order(spark, data_dir):
        query = (late_line_signs(headers, lines).writeStream.foreachBatch(write).outputMode("update")
                 .option("checkpointLocation", checkpoint(root)).trigger(availableNow=True).start())
    run_until_drained(query)
    if not store.path_exists(spark, signs_root):
        return spark.createDataFrame([], "order_id bigint, product_id bigint, order_date date, "
                                         "added_at timestamp_ntz, days_late int")
    return audit_from_signs(spark.read.parquet(signs_root).drop("batch"))


STREAM_LATE_LINE_AUDIT_SQL = """
WITH orders AS (
    SELECT order_id, min(order_date) AS order_date FROM order_headers
    GROUP BY order_id HAVING min(order_date) IS NOT NULL)
SELECT l.order_id, l.product_id, o.order_date, l.added_at,
       CAST(CAST(l.added_at AS DATE) - o.order_date AS INT) AS days_late
FROM order_lines l JOIN orders o ON o.order_id = l.order_id
WHERE l.added_at IS NOT NULL AND CAST(l.added_at AS DATE) > o.order_date"""
