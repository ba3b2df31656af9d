"""Shared fixtures: one local Spark session and helpers to build small raw tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables (required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    s = (SparkSession.builder.master("local[*]")
         .appName("clickscope-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
         .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture()
def tables(spark, scratch):
    """Write small raw tables into a fresh folder: ``tables(name=(rows, ddl), ...) -> folder``."""
    counter = {"n": 0}

    def make(**named):
        counter["n"] += 1
        folder = tempfile.mkdtemp(prefix="tables-", dir=scratch)
        for name, (rows, ddl) in named.items():
            spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return make


ACTION_DDL = (
    "date string, user_id bigint, session_id string, page_id bigint, action_time string, "
    "search_keyword string, click_category_id bigint, click_product_id bigint, "
    "order_category_ids string, order_product_ids string, pay_category_ids string, "
    "pay_product_ids string, city_id bigint"
)
USER_DDL = ("user_id bigint, username string, name string, age int, professional string, "
            "city string, sex string")
TASK_DDL = ("task_id bigint, task_name string, create_time string, start_time string, finish_time string, "
            "task_type string, task_status string, task_param string")
AD_LOG_DDL = "log_offset bigint, log_partition int, recv_ts timestamp, line string"
NEWS_DDL = "date string, ts_ms bigint, userid bigint, pageid bigint, section string, action string"


def action(session, time, user=1, page=None, kw=None, click_cat=None, click_prod=None, order_cats=None,
           pay_cats=None, date=None, city=None):
    """One raw action row (made up for the tests)."""
    d = date or (time[:10] if time else "2024-03-01")
    return (d, user, session, page, time, kw, click_cat, click_prod, order_cats, None, pay_cats, None, city)


def task(task_id, param, task_type="session"):
    return (task_id, f"task {task_id}", "2024-03-01 00:00:00", None, None, task_type, "created", param)
