"""Management reports against their SQL, and a worked basket by hand."""

import pytest
from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

from salescast.operators.reports import bought_together
from salescast.plans import reports

JOBS = {"monthly_revenue_report": reports.MONTHLY_REVENUE_REPORT_SQL, "products_bought_together": reports.PRODUCTS_BOUGHT_TOGETHER_SQL,
        "customer_retention": reports.CUSTOMER_RETENTION_SQL, "sales_decomposition": reports.SALES_DECOMPOSITION_SQL}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_report_equals_its_sql(spark, scale, name):
    assert_same_rows(rows_of_spark(getattr(reports, name)(spark, data_dir(scale))), rows_of_duck(duck(data_dir(scale)), JOBS[name]))


def test_shared_orders_and_lift_are_the_same_from_either_side(spark):
    lines = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (4, 3)], "order_id long, product_id long")
    rows = {r["product_id"]: r for r in bought_together(lines).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["shared_orders"], round(rows[1]["share"], 6), round(rows[1]["lift"], 6)) == (2, 0.666667, 1.333333)
    assert rows[2]["shared_orders"] == 2 and rows[2]["lift"] == pytest.approx(rows[1]["lift"])
