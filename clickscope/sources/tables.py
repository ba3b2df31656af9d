"""Typed access to the raw tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


#: Columns of the raw action log, in stored order.
ACTION_COLUMNS = [
    "date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids",
    "order_product_ids", "pay_category_ids", "pay_product_ids", "city_id",
]

#: Action columns written to detail tables (the task id replaces date and city).
DETAIL_COLUMNS = [c for c in ACTION_COLUMNS if c not in ("date", "city_id")]
