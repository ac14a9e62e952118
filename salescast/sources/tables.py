"""Scans of the Parquet tables a data folder holds.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Scans select
only the columns a job needs, so Spark reads only those column chunks, and
filters written after the scan are pushed into the Parquet reader.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# The tables of the retail data model and their columns.
TABLE_COLUMNS = {
    "order_headers": ["order_id", "state", "order_date", "agent_id", "customer_id", "remark"],
    "order_lines": ["product_id", "order_id", "quantity", "added_at"],
    "customers": ["customer_id", "full_name", "city", "joined_on"],
    "agents": ["agent_id", "full_name", "team", "hired_on"],
    "products": ["product_id", "product_name", "category", "list_price"],
    "model_settings": ["model_name", "setting_name", "setting_value"],
    "daily_feed": ["store_code", "day_text", "qty_text", "received_at"],
    "holdout_scores": ["run_id", "case_date", "actual", "prediction"],
    "weekday_means": ["series_id", "month_key", "mon", "tue", "wed", "thu", "fri", "sat", "sun"],
    "class_cases": ["case_id"] + [f"col_{i:02d}" for i in range(1, 11)] + ["target"],
    "csv_exports": ["export_id", "layout", "line_no", "line_text"],
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan table ``name`` of ``data_dir``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def table_schema(spark: SparkSession, data_dir: str, name: str):
    """The stored schema of a table, used to declare stream sources."""
    return spark.read.parquet(table_path(data_dir, name)).schema
