"""The daily sales series, the weekday pivot and day scoring, kept current from streamed orders and lines.

Order headers and lines are merged into one stream keyed by blocks of
consecutive order ids. Per order, Spark's state store keeps the earliest
non-null date, whether a header arrived, and the line count and quantity so
far. Whenever an order changes, the state function emits signed per-day
deltas: it retracts what the order contributed before and adds what it
contributes now. A line that
arrives before its order waits in the order's state and counts once the
order arrives; a correction that moves an order to an earlier date moves
its lines with it. Each micro-batch's deltas are summed per day and merged
into a day table (one row per calendar day), written as one committed
version per batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salescast.functions import month_key, weekday_number
from salescast.operators.sales import weekday_month_avg, weekday_pivot
from salescast.session import ship_package
from salescast.sources import store
from salescast.streaming.common import checkpoint, dealt_by_order, run_until_drained, stream_root, table_stream

_EVENTS = ["order_id", "kind", "day", "quantity"]

DELTA_SCHEMA = T.StructType([
    T.StructField("day", T.IntegerType()), T.StructField("d_orders", T.LongType()),
    T.StructField("d_lines", T.LongType()), T.StructField("d_quantity", T.LongType()),
    T.StructField("d_quantities", T.LongType())])

# Orders are kept in blocks of consecutive ids: one state row per block holds
# the block's orders as parallel arrays, so one Python call updates a whole
# block at once. New orders take new ids, so a batch mostly touches new blocks.
BLOCK_SIZE = 1024
NO_DAY = -(2 ** 31)
_STATE_COLUMNS = ["order_id", "seen", "day", "n_lines", "quantity", "n_quantities",
                  "emitted", "e_day", "e_lines", "e_quantity", "e_quantities"]
_STATE_TYPES = [T.LongType(), T.BooleanType(), T.IntegerType(), T.LongType(), T.LongType(),
                T.LongType(), T.BooleanType(), T.IntegerType(), T.LongType(), T.LongType(), T.LongType()]
STATE_SCHEMA = T.StructType([T.StructField(c, T.ArrayType(t, containsNull=False))
                             for c, t in zip(_STATE_COLUMNS, _STATE_TYPES)])

DAY_TABLE = "days"


def order_events(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers and lines as one stream of (order_id, kind, day, quantity) events."""
    h = headers.select("order_id", F.lit("h").alias("kind"),
                       F.unix_date("order_date").alias("day"), F.lit(None).cast("bigint").alias("quantity"))
    ln = lines.select("order_id", F.lit("l").alias("kind"), F.lit(None).cast("int").alias("day"),
                      F.col("quantity").cast("bigint"))
    return h.unionByName(ln)


def _load_block(state: GroupState) -> pd.DataFrame:
    if state.exists:
        return pd.DataFrame(dict(zip(_STATE_COLUMNS, (list(v) for v in state.get)))).set_index("order_id")
    empty = {c: pd.Series(dtype="int64") for c in _STATE_COLUMNS}
    empty["seen"] = empty["emitted"] = pd.Series(dtype="bool")
    return pd.DataFrame(empty).set_index("order_id")


def _block_deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Update a block of orders with this batch's events and emit the per-day deltas."""
    events = pd.concat(list(batches), ignore_index=True)
    block = _load_block(state)
    is_head = events["kind"].to_numpy() == "h"
    heads, lines = events[is_head], events[~is_head]
    head_rows = heads.groupby("order_id").size()
    head_day = heads.groupby("order_id")["day"].min()
    per_line = lines.groupby("order_id")["quantity"].agg(["size", "sum", "count"])
    touched = head_rows.index.union(per_line.index)
    cur = block.reindex(touched)

    def add(col: str, extra: pd.Series) -> np.ndarray:
        return (cur[col].fillna(0).to_numpy(dtype="int64")
                + extra.reindex(touched, fill_value=0).to_numpy(dtype="int64"))

    seen = cur["seen"].eq(True).to_numpy() | (head_rows.reindex(touched, fill_value=0).to_numpy() > 0)
    old_day = cur["day"].to_numpy(dtype="float64")
    old_day[old_day == NO_DAY] = np.nan
    day = np.fmin(old_day, head_day.reindex(touched).to_numpy(dtype="float64"))
    n_lines, qty = add("n_lines", per_line["size"]), add("quantity", per_line["sum"].round())
    nq = add("n_quantities", per_line["count"])
    active = seen & ~np.isnan(day)
    emitted = cur["emitted"].eq(True).to_numpy()
    e_day = cur["e_day"].fillna(NO_DAY).to_numpy(dtype="int64")
    e_lines, e_qty = cur["e_lines"].fillna(0).to_numpy("int64"), cur["e_quantity"].fillna(0).to_numpy("int64")
    e_nq = cur["e_quantities"].fillna(0).to_numpy("int64")
    day_i = np.where(active, np.nan_to_num(day, nan=NO_DAY), NO_DAY).astype("int64")
    same = active & emitted & (day_i == e_day) & (n_lines == e_lines) & (qty == e_qty) & (nq == e_nq)
    changed = (active | emitted) & ~same
    out = []
    retract = changed & emitted
    if retract.any():
        out.append(pd.DataFrame({"day": e_day[retract], "d_orders": -1, "d_lines": -e_lines[retract],
                                 "d_quantity": -e_qty[retract], "d_quantities": -e_nq[retract]}))
    post = changed & active
    if post.any():
        out.append(pd.DataFrame({"day": day_i[post], "d_orders": 1, "d_lines": n_lines[post],
                                 "d_quantity": qty[post], "d_quantities": nq[post]}))
    updated = pd.DataFrame({
        "seen": seen, "day": np.where(np.isnan(day), NO_DAY, np.nan_to_num(day, nan=0)).astype("int64"),
        "n_lines": n_lines, "quantity": qty, "n_quantities": nq, "emitted": active, "e_day": day_i,
        "e_lines": np.where(active, n_lines, 0), "e_quantity": np.where(active, qty, 0),
        "e_quantities": np.where(active, nq, 0)}, index=touched)
    block = pd.concat([block.drop(index=touched, errors="ignore"), updated])
    state.update(tuple([block.index.to_numpy(dtype="int64").tolist()]
                       + [block[c].to_numpy().tolist() for c in _STATE_COLUMNS[1:]]))
    if out:
        deltas = pd.concat(out, ignore_index=True).groupby("day", as_index=False).sum()
        yield deltas[[f.name for f in DELTA_SCHEMA.fields]].astype(
            {"day": "int32", "d_orders": "int64", "d_lines": "int64", "d_quantity": "int64",
             "d_quantities": "int64"})


def order_day_deltas(events: DataFrame) -> DataFrame:
    """Signed per-day deltas (orders, lines, quantity, non-NULL quantities) from the order event stream."""
    blocks = events.withColumn("block", F.call_function("div", F.col("order_id"), F.lit(BLOCK_SIZE)))
    return blocks.groupBy("block").applyInPandasWithState(
        _block_deltas, DELTA_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def _empty_days(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "day int, n_orders bigint, n_lines bigint, quantity bigint, n_quantities bigint")


def merge_day_deltas(spark: SparkSession, root: str, deltas: DataFrame, batch_id: int) -> bool:
    """Add one batch's deltas to the day table and commit it as version ``batch_id + 1``."""
    version = batch_id + 1
    if version in store.committed_versions(spark, root):
        return False
    summed = deltas.groupBy("day").agg(
        F.sum("d_orders").alias("n_orders"), F.sum("d_lines").alias("n_lines"),
        F.sum("d_quantity").alias("quantity"), F.sum("d_quantities").alias("n_quantities"))
    prev_version = store.latest_before(spark, root, version)
    prev = (store.read_versioned(spark, root, DAY_TABLE, prev_version) if prev_version
            else _empty_days(spark))
    merged = (prev.unionByName(summed).groupBy("day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_orders", "n_lines", "quantity", "n_quantities")])
        .where((F.col("n_orders") != 0) | (F.col("n_lines") != 0)))
    return store.commit_version(spark, root, {DAY_TABLE: merged.coalesce(1)}, version)


def current_days(spark: SparkSession, root: str) -> DataFrame:
    """The day table: sale_date, n_orders, n_lines, quantity (NULL when no line has one)."""
    if store.current_version(spark, root) is None:
        days = _empty_days(spark)
    else:
        days = store.read_versioned(spark, root, DAY_TABLE)
    return days.select(F.date_from_unix_date("day").alias("sale_date"), "n_orders", "n_lines",
                       F.when(F.col("n_quantities") > 0, F.col("quantity")).alias("quantity"))


def run_day_stream(spark: SparkSession, data_dir: str, root: str,
                   on_batch: Callable[[DataFrame, int], None] | None = None,
                   max_files_per_trigger: int | None = None) -> None:
    """Drain the header and line streams of ``data_dir`` into the day table under ``root``."""
    ship_package(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    headers = table_stream(spark, data_dir, "order_headers", max_files_per_trigger)
    lines = table_stream(spark, data_dir, "order_lines", max_files_per_trigger)
    deltas = order_day_deltas(order_events(headers, lines))
    table_root = posixpath.join(root, "table")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        merge_day_deltas(spark, table_root, batch, batch_id)
        batch.unpersist()
        if on_batch is not None:
            on_batch(current_days(spark, table_root), batch_id)

    with dealt_by_order(spark, data_dir):
        query = (deltas.writeStream.foreachBatch(write).outputMode("update")
                 .option("checkpointLocation", checkpoint(root)).trigger(availableNow=True).start())
    run_until_drained(query)


def stream_daily_sales(spark: SparkSession, data_dir: str, target: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily sales series kept current from streamed order headers and lines.

    After the streams are drained the stored series equals the batch
    roll-up of everything that arrived, however late or out of order.
    """
    root = stream_root(spark, "daily_sales", data_dir, target)
    run_day_stream(spark, data_dir, root, max_files_per_trigger=max_files_per_trigger)
    days = current_days(spark, posixpath.join(root, "table"))
    return days.where(F.col("n_lines") > 0).select("sale_date", "quantity")


def stream_weekday_pivot(spark: SparkSession, data_dir: str, target: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The order-weighted month-by-weekday pivot kept current from streamed orders and lines."""
    root = stream_root(spark, "weekday_pivot", data_dir, target)
    run_day_stream(spark, data_dir, root, max_files_per_trigger=max_files_per_trigger)
    days = current_days(spark, posixpath.join(root, "table"))
    counted = (days.where((F.col("n_lines") > 0) & F.col("quantity").isNotNull())
               .select("sale_date", month_key("sale_date").alias("year_month"),
                       weekday_number("sale_date", "iso").alias("weekday"), "n_orders", "quantity"))
    return weekday_pivot(weekday_month_avg(counted, weighted=True))


def score_new_days_stream(spark: SparkSession, data_dir: str, model_name: str = "sales_forecast_fast",
                          cutoff: str | None = None, target: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Score sale days on or after the cutoff with a stored regressor as orders and lines stream in.

    The regressor is fitted on the batch series before the cutoff and
    stored. Each micro-batch rescores the days whose totals it changed, and
    the predictions table (one row per day) is committed per batch id.
    """
    from salescast.ml import registry, regression
    from salescast.ml.settings import load_settings
    from salescast.operators import features as feat
    from salescast.plans.daily import sales_series
    from salescast.sources.tables import scan_table

    root = stream_root(spark, "score_days", data_dir, target)
    settings = load_settings(scan_table(spark, data_dir, "model_settings"), model_name)
    start = dt.date.fromisoformat(cutoff) if cutoff else settings.cutoff_date
    models = posixpath.join(root, "models")
    try:
        model = registry.load_model(models, model_name)
    except KeyError:
        series = feat.calendar_features(sales_series(spark, data_dir), "sale_date", "iso")
        train, _ = feat.time_split(series, "sale_date", start)
        model = regression.fit_regressor(train, feat.CALENDAR_FEATURES, "quantity", settings)
        registry.save_model(model, models, model_name)
    preds_root = posixpath.join(root, "predictions")

    def score(days: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in store.committed_versions(spark, preds_root):
            return
        # Every series day from the cutoff on; a day whose lines all lack a quantity keeps actual NULL.
        live = days.where((F.col("n_lines") > 0) & (F.col("sale_date") >= F.lit(start)))
        scored = regression.predict(model, feat.calendar_features(live, "sale_date", "iso"),
                                    "sale_date", "quantity")
        store.commit_version(spark, preds_root, {"scores": scored.coalesce(1)}, version)

    run_day_stream(spark, data_dir, root, on_batch=score, max_files_per_trigger=max_files_per_trigger)
    if store.current_version(spark, preds_root) is None:
        return spark.createDataFrame([], "case_id date, actual bigint, prediction double")
    return store.read_versioned(spark, preds_root, "scores")


def _sql():
    from salescast.plans.daily import DAILY_SALES_ROLLUP_SQL, WEEKDAY_MONTH_PIVOT_REPORT_SQL
    return DAILY_SALES_ROLLUP_SQL, WEEKDAY_MONTH_PIVOT_REPORT_SQL


# When the streams are drained the results equal the batch roll-up and pivot.
STREAM_DAILY_SALES_SQL, STREAM_WEEKDAY_PIVOT_SQL = _sql()
