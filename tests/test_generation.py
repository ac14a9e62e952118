"""Generated calendar, demand, plans, orders and lines against DuckDB and their laws."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from salescast.operators import generate as gen
from salescast.plans import generation

CASES = ["calendar_spine", "seasonal_demand_curve", "weekday_scale", "daily_order_plan",
         "expand_orders", "assign_customers_agents", "allocate_products", "line_timestamps",
         "classification_cases", "keyed_draws"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, name):
    folder = data_dir("sf0.001")
    sql = getattr(generation, name.upper() + "_SQL")
    result = getattr(generation, name)(spark, folder)
    assert_same_rows(rows_of_spark(result), rows_of_duck(duck(folder), sql), rel=1e-9)


def test_weekday_scale_values(spark):
    got = spark.range(1, 8).select(gen.weekday_scale(F.col("id")).alias("s")).collect()
    expected = [1.300000, 1.065451, 1.007522, 1.169835, 1.430165, 1.592478, 1.534549]
    assert [round(r["s"], 6) for r in got] == expected


def test_keyed_hash_worked_case(spark):
    from salescast.functions import keyed_hash
    assert spark.range(1).select(keyed_hash(7, "a", F.lit(1))).first()[0] == 3322717986


def test_expand_orders_ids_step_by_two(spark):
    plan = spark.createDataFrame(
        [("2024-01-01", 2), ("2024-01-02", 0), ("2024-01-03", 3)], "day string, n_orders long"
    ).select(F.col("day").cast("date").alias("day"), "n_orders")
    got = [r["order_id"] for r in gen.expand_orders(plan, 1000).orderBy("order_id").collect()]
    assert got == [1002, 1004, 1006, 1008, 1010]


def test_allocate_products_pool_per_day(spark):
    plan = spark.createDataFrame([("2024-01-01", 4, 2, 3)],
                                 "day string, n_orders long, n_lines long, quantity long"
                                 ).withColumn("day", F.col("day").cast("date"))
    orders = gen.expand_orders(plan, 0)
    products = spark.range(100001, 100006).withColumnRenamed("id", "product_id")
    lines = gen.allocate_products(orders, plan, products)
    per_order = sorted((r["n"] for r in lines.groupBy("order_id").count()
                        .withColumnRenamed("count", "n").collect()), reverse=True)
    assert per_order == [2, 2, 1]
    assert lines.agg(F.sum("quantity")).first()[0] == 15
    assert lines.select("product_id").distinct().count() == 5
    placed = gen.allocate_products(gen.expand_orders(plan, 0, with_position=True), plan, products)
    assert rows_of_spark(placed) == rows_of_spark(lines)


def test_generation_independent_of_partitions(spark):
    folder = data_dir("sf0.001")
    a = rows_of_spark(generation.allocate_products(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows_of_spark(generation.allocate_products(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_sales_generation_run_replaces_tables(spark, tmp_path):
    folder = data_dir("sf0.001")
    target = str(tmp_path / "generated")
    first = {r["table_name"]: r["row_count"] for r in
             generation.sales_generation_run(spark, folder, 2020, 2020, target=target).collect()}
    again = {r["table_name"]: r["row_count"] for r in
             generation.sales_generation_run(spark, folder, 2020, 2020, target=target).collect()}
    assert first == again and first["order_headers"] > 0 and first["order_lines"] > 0


def test_generated_lines_follow_their_orders(spark, tmp_path):
    from salescast.sources import store
    target = str(tmp_path / "generated")
    generation.sales_generation_run(spark, data_dir("sf0.001"), 2021, 2021, target=target)
    headers = store.read_versioned(spark, target, "order_headers")
    lines = store.read_versioned(spark, target, "order_lines")
    joined = lines.join(headers, "order_id")
    assert joined.count() == lines.count()
    assert joined.where(F.to_date("added_at") != F.col("order_date")).count() == 0
    assert joined.where(~F.hour("added_at").between(1, 11)).count() == 0
    per_day = lines.join(headers, "order_id").groupBy("order_date", "product_id").count()
    assert per_day.where("count > 1").count() == 0
    assert headers.select("order_id").distinct().count() == headers.count()
