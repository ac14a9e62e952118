"""Streaming jobs: final state equals the batch result, across several batches and restarts.

Each test lands made-up order data as several Parquet files in a folder and
drains the stream one file per micro-batch, stopping and restarting between
landings.
"""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from conftest import duck, rows_of_duck, rows_of_spark
from salescast.operators import orders
from salescast.plans import daily
from salescast.streaming import daily_sales, ingest, late_lines, watermarked

HEADERS = "order_id long, state int, order_date date, agent_id long, customer_id long, remark string"
LINES = "product_id long, order_id long, quantity long, added_at timestamp_ntz"
FEED = "store_code string, day_text string, qty_text string, received_at timestamp_ntz"

D = dt.date
T = dt.datetime

# Made-up orders: a copy, a correction moving order 4 to an earlier day, an undated order,
# an order without lines and lines that arrive before their order.
HEADER_BATCHES = [
    [(2, 0, D(2024, 1, 1), 1, 10, None), (2, 0, D(2024, 1, 1), 1, 10, None),
     (4, 0, D(2024, 1, 8), 2, 11, None), (6, 0, None, 1, 12, None)],
    [(8, 0, D(2024, 1, 2), 3, 13, "a remark"), (10, 0, D(2024, 1, 15), 3, 14, None)],
    [(4, 0, D(2024, 1, 3), 5, 11, None), (12, 0, D(2024, 1, 2), 1, 10, None)],
]
LINE_BATCHES = [
    [(100, 2, 4, T(2024, 1, 1, 3, 0, 0)), (101, 2, 6, T(2024, 1, 3, 4, 0, 0)),
     (100, 12, 5, T(2024, 1, 2, 5, 0, 0)), (100, 99, 7, T(2024, 1, 1, 1, 0, 0))],
    [(102, 4, 30, T(2024, 1, 9, 1, 0, 0)), (102, 4, 30, T(2024, 1, 9, 1, 0, 0)),
     (103, 8, None, None), (104, 6, 3, T(2024, 1, 5, 1, 0, 0))],
    [(105, 8, -2, T(2024, 1, 2, 2, 0, 0)), (106, 12, 0, T(2024, 1, 20, 2, 0, 0))],
]


def _land(spark, folder, name, rows, schema, part):
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    return path


def _run_batches(spark, tmp_path, job, **kw):
    landing = str(tmp_path / "landing")
    target = str(tmp_path / "state")
    result = None
    for i, (h, ln) in enumerate(zip(HEADER_BATCHES, LINE_BATCHES)):
        _land(spark, landing, "order_headers", h, HEADERS, i)
        _land(spark, landing, "order_lines", ln, LINES, i)
        result = job(spark, landing, target=target, max_files_per_trigger=1, **kw)
    return landing, target, result


def test_stream_daily_sales_equals_batch_rollup(spark, tmp_path):
    landing, target, result = _run_batches(spark, tmp_path, daily_sales.stream_daily_sales)
    expected = rows_of_spark(daily.daily_sales_rollup(spark, landing, warehouse=str(tmp_path / "wh")))
    assert rows_of_spark(result) == expected
    # Order 4 moved to 3 January: its 60 units count there; order 99 never arrived.
    assert dict(expected)[D(2024, 1, 3)] == 60
    again = daily_sales.stream_daily_sales(spark, landing, target=target)
    assert rows_of_spark(again) == expected


def test_stream_weekday_pivot_equals_batch(spark, tmp_path):
    landing, _, result = _run_batches(spark, tmp_path, daily_sales.stream_weekday_pivot)
    expected = daily.weekday_month_pivot_report(spark, landing, warehouse=str(tmp_path / "wh"))
    assert rows_of_spark(result) == rows_of_spark(expected)


def test_stream_late_line_audit(spark, tmp_path):
    _, _, result = _run_batches(spark, tmp_path, late_lines.stream_late_line_audit)
    got = sorted((r["order_id"], r["product_id"], r["days_late"]) for r in result.collect())
    # Order 4 is dated 3 January after the correction: both copies of its 9 January line are 6 days late.
    assert got == [(2, 101, 2), (4, 102, 6), (4, 102, 6), (12, 106, 18)]


def test_line_append_is_exactly_once(spark, tmp_path):
    landing, target, result = _run_batches(spark, tmp_path, ingest.order_line_append_restartable)
    again = ingest.order_line_append_restartable(spark, landing, target=target)
    source = spark.read.parquet(os.path.join(landing, "order_lines.parquet"))
    assert rows_of_spark(again) == rows_of_spark(source) == rows_of_spark(result)


def test_header_upsert_keeps_one_input_row_per_order(spark, tmp_path):
    landing, target, result = _run_batches(spark, tmp_path, ingest.order_header_upsert)
    rows = {r["order_id"]: tuple(r) for r in result.collect()}
    inputs = {tuple(r) for batch in HEADER_BATCHES for r in batch}
    assert sorted(rows) == [2, 4, 6, 8, 10, 12]
    assert all(tuple(v) in inputs for v in rows.values())
    again = ingest.order_header_upsert(spark, landing, target=target)
    assert rows_of_spark(again) == rows_of_spark(result)


def test_watermarked_stream_holds_every_day_in_time(spark, tmp_path):
    """All days are there, the last ones included, with the lines added within two days of their order."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    result = watermarked.stream_daily_sales_watermarked(spark, folder, max_delay_days=2, target=str(tmp_path))
    expected = duck(folder).execute("""
        WITH orders AS (SELECT order_id, min(order_date) AS day FROM order_headers GROUP BY 1 HAVING min(order_date) IS NOT NULL)
        SELECT day, sum(quantity)::BIGINT, count(*) FROM orders JOIN order_lines USING (order_id)
        WHERE added_at::DATE BETWEEN day AND day + 2 GROUP BY day""").fetchall()
    assert rows_of_spark(result.drop("final")) == sorted(expected, key=repr)
    assert result.where("final").count() > 0.9 * len(expected) and result.where("NOT final").count() > 0


def test_lines_of_an_order_and_day_are_summed_before_they_are_kept(spark):
    lines = spark.createDataFrame([(100, 2, 4, T(2024, 1, 1, 3)), (101, 2, None, T(2024, 1, 1, 5)), (102, 2, 6, T(2024, 1, 1, 4)),
                                   (100, 2, 1, T(2024, 1, 2, 3)), (100, 4, None, T(2024, 1, 1, 3)), (100, 4, 9, None)], LINES).coalesce(1)
    rows = watermarked.summed_lines(lines).collect()
    assert sorted(map(tuple, rows)) == [(2, 1, 1, T(2024, 1, 2, 3)), (2, 10, 3, T(2024, 1, 1, 5)), (4, None, 1, T(2024, 1, 1, 3))]


def test_watermarked_stream_drops_only_late_lines(spark, tmp_path):
    _, _, result = _run_batches(spark, tmp_path, watermarked.stream_daily_sales_watermarked, max_delay_days=2)
    got = {r["sale_date"]: r["quantity"] for r in result.collect()}
    # 1 January has a line two days late; those of orders 4 and 12 that came later are dropped.
    assert got[D(2024, 1, 1)] == 10 and set(got) <= {D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 8)}


def test_late_line_times_do_not_depend_on_the_time_zone(spark, tmp_path):
    landing, zone = str(tmp_path / "landing"), spark.conf.get("spark.sql.session.timeZone")
    # 02:30 does not exist in New York on 10 March 2024.
    _land(spark, landing, "order_headers", [(2, 0, D(2024, 3, 9), 1, 10, None)], HEADERS, 0)
    _land(spark, landing, "order_lines", [(100, 2, 4, T(2024, 3, 10, 2, 30, 0, 123456)), (101, 2, 4, T(1969, 1, 1, 0, 0, 1))], LINES, 0)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = late_lines.stream_late_line_audit(spark, landing, target=str(tmp_path / "state")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r["added_at"], r["days_late"]) for r in rows] == [(T(2024, 3, 10, 2, 30, 0, 123456), 1)]


@pytest.mark.parametrize("job", [daily_sales.stream_daily_sales, late_lines.stream_late_line_audit, ingest.stream_agent_monthly_sales])
def test_state_of_orders_is_dealt_over_more_tasks_for_more_lines(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(orders, "LINES_PER_TASK", 1)
    landing, target = str(tmp_path / "landing"), tmp_path / "state"
    for i, (h, ln) in enumerate(zip(HEADER_BATCHES, LINE_BATCHES)):
        _land(spark, landing, "order_headers", h, HEADERS, i)
        _land(spark, landing, "order_lines", ln, LINES, i)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    assert job(spark, landing, target=str(target)).count() > 0
    assert sum(p.name.isdigit() for p in (target / "checkpoint" / "state" / "0").iterdir()) == 10 > int(usual)
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_agent_months_equal_batch(spark, tmp_path):
    landing, target, result = _run_batches(spark, tmp_path, ingest.stream_agent_monthly_sales)
    con = duckdb.connect()
    for name in ("order_headers", "order_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{landing}/{name}.parquet/*.parquet')")
    con.execute("CREATE TABLE agents (agent_id BIGINT, team VARCHAR)")
    expected = rows_of_duck(con, ingest.STREAM_AGENT_MONTHLY_SALES_SQL)
    assert rows_of_spark(result) == expected
    assert rows_of_spark(ingest.stream_agent_monthly_sales(spark, landing, target=target)) == expected


def test_merge_stopped_before_its_commit_loses_nothing(spark, tmp_path, monkeypatch):
    landing, target = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, landing, "order_headers", HEADER_BATCHES[0], HEADERS, 0)
    before = rows_of_spark(ingest.order_header_upsert(spark, landing, target=target))
    _land(spark, landing, "order_headers", HEADER_BATCHES[1], HEADERS, 1)

    def stop(*args):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patched:
        patched.setattr(ingest.store, "append_changes", stop)
        with pytest.raises(StreamingQueryException):
            ingest.order_header_upsert(spark, landing, target=target)
    schema = spark.read.parquet(os.path.join(landing, "order_headers.parquet")).schema
    stored = ingest.store.newest_rows(spark, os.path.join(target, "orders"), schema, ["order_id"])
    assert rows_of_spark(stored) == before
    after = ingest.order_header_upsert(spark, landing, target=target)
    assert sorted(r["order_id"] for r in after.collect()) == [2, 4, 6, 8, 10]
