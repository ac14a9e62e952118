"""Bucketed and monthly tables: their plans read no more than they must, and their results equal the SQL."""

import os

import pytest
from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

from salescast.plans import  quality
from salescast.plans.daily import DAILY_SALES_ROLLUP_SQL


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_roll_up_of_stored_tables_does_not_shuffle_by_order(spark, tmp_path, scale):
    series = quality.stored_daily_sales(spark, data_dir(scale), str(tmp_path))
    assert "hashpartitioning(order_id" not in plan(series)
    assert_same_rows(rows_of_spark(series), rows_of_duck(duck(data_dir(scale)), quality.STORED_DAILY_SALES_SQL))
