"""Inputs at the edge of what the jobs accept; all rows here are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickscope.functions.records import first_json_field, is_json_object
from clickscope.plans import actions, corpus, pageflow, site
from clickscope.streaming import site as site_streams

from .conftest import ACTION_DDL, NEWS_DDL, TASK_DDL, action, data_dir, task


def test_only_whole_json_objects_are_read(spark):
    texts = ['{"a": 0}', ' {"a": "0"} ', '{"a": 0} junk', "{'a': 0}", '{"a": null, "a": 0}', "[1]", '{"a": 0},{"b": 1}', "", None, '{"a": 0']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in df.select(is_json_object("t")).collect()] == [True, True, False, False, True, False, False, False, False, False]
    assert [r[0] for r in df.select(first_json_field("t", "a")).collect()] == ["0", "0"] + [None] * 8


def test_last_empty_line_counts(spark):
    docs = spark.createDataFrame([("a\n\n",), ("b\n",)], "text string")
    assert {tuple(r) for r in corpus.count_lines(docs).collect()} == {("a", 1), ("", 1), ("b", 1)}


def test_sample_does_not_depend_on_file_splits(spark):
    root, name = os.path.join(data_dir(), "sf0.01"), "spark.sql.files.maxPartitionBytes"
    before, samples = spark.conf.get(name), []
    try:
        for size in ("128m", "64k"):
            spark.conf.set(name, size)
            samples.append(sorted(map(str, actions.action_bernoulli_sample(spark, root).collect())))
    finally:
        spark.conf.set(name, before)
    assert samples[0] == samples[1]
    assert abs(len(samples[0]) / spark.read.parquet(f"{root}/user_visit_action.parquet").count() - 0.1) < 0.01


def test_page_report_holds_views_without_a_page(spark, tables, scratch):
    rows = [("2024-03-01", 1, 1, None, "a", "view"), ("2024-03-01", 2, 1, None, "a", "view"), ("2024-03-01", 3, None, 5, "a", "view")]
    site.site_daily_report(spark, tables(news_access=(rows, NEWS_DDL)), f"{scratch}/report").collect()
    pages = spark.read.parquet(f"{scratch}/report/site_daily_page_report")
    assert {(r["pageid"], r["views"]) for r in pages.collect()} == {(None, 2), (5, 1)}


def test_a_flow_cut_to_one_page_clears_the_task(spark, tables, scratch):
    from .conftest import ACTION_DDL, action
    acts = ([action("s", "2024-03-01 10:00:00", page=1), action("s", "2024-03-01 10:00:01", page=2)], ACTION_DDL)
    for flow, rows in (("1,2", 1), ("1", 0)):
        root = tables(user_visit_action=acts, analysis_task=([task(1, '{"targetPageFlow": ["%s"]}' % flow, "page")], TASK_DDL))
        assert pageflow.page_conversion_task(spark, root, 1, f"{scratch}/flow").count() == rows
        stored = spark.read.schema("task_id bigint, step int").parquet(f"{scratch}/flow/page_split_conver_rate")
        assert stored.count() == rows


def test_a_rewritten_table_gives_only_its_own_views(spark, scratch):
    path = f"{scratch}/rewritten"
    for n in (3, 2):
        rows = [("2024-03-01", 1709251200000 + i, 1, 7, "a", "view") for i in range(n)]
        spark.createDataFrame(rows, NEWS_DDL).coalesce(1).write.mode("overwrite").parquet(f"{path}/news_access.parquet")
        assert site_streams.stream_page_views(spark, path).agg(F.sum("pv")).first()[0] == n


def test_a_log_without_readable_rows_is_typed(spark, tables):
    for name, rows in (("none", []), ("unreadable", [action("s", "soon"), action("s", None)])):
        root = tables(user_visit_action=(rows, ACTION_DDL))
        typed = actions.clean_user_visit_action(spark, root, out_dir=f"{root}/{name}")
        assert typed.count() == 0 and typed.schema["date"].dataType.typeName() == "date"
        assert spark.read.parquet(f"{root}/{name}/user_visit_action_quarantine").count() == len(rows)
