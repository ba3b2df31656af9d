"""Session summaries, cohort filter, length buckets, quotas, sample and top categories on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clickscope.plans import sessions

from .conftest import ACTION_DDL, TASK_DDL, USER_DDL, action, task


def _users(*rows):
    return (list(rows), USER_DDL)


def test_summary_start_length_steps_and_sets(spark, tables):
    rows = [
        action("s1", "2024-03-01 9:00:30", kw="b", click_cat=12),
        action("s1", "2024-03-01 9:00:00", kw="a", click_cat=1),
        action("s1", "2024-03-01 09:01:00", kw="", click_cat=None),
        action("s1", "2024-03-01 9:01:00", kw="a", click_cat=12),
        action("s1", "2024-03-01T09:05:00Z", kw="A"),
        action("s2", None, user=None),
    ]
    root = tables(user_visit_action=(rows, ACTION_DDL))
    got = {r["session_id"]: r for r in sessions.session_summary(spark, root).collect()}
    s1 = got["s1"]
    assert s1["start_time"] == dt.datetime(2024, 3, 1, 9, 0, 0)
    assert s1["visit_length"] == 60
    assert s1["step_length"] == 5
    assert s1["click_category_ids"] == [1, 12]
    assert s1["search_keywords"] == ["A", "a", "b"]
    assert got["s2"]["user_id"] is None and got["s2"]["start_time"] is None and got["s2"]["visit_length"] is None


def test_date_range_cuts_sessions_at_the_edge(spark, tables):
    rows = [action("s", "2024-03-01 23:59:00"), action("s", "2024-03-02 00:01:00")]
    root = tables(user_visit_action=(rows, ACTION_DDL))
    r = sessions.session_summary(spark, root, "2024-03-02", "2024-03-02").collect()
    assert [(x["step_length"], x["visit_length"]) for x in r] == [(1, 0)]


def test_profiles_drop_unknown_and_null_users(spark, tables):
    rows = [action("known", "2024-03-01 1:00:00", user=1), action("unknown", "2024-03-01 1:00:00", user=9),
            action("anon", "2024-03-01 1:00:00", user=None)]
    users = _users((1, "u1", "n", 30, "P", "C", "male"), (1, "u1", "n", 30, "P", "C", "male"))
    root = tables(user_visit_action=(rows, ACTION_DDL), user_info=users)
    got = sessions.session_profiles(spark, root).collect()
    assert [r["session_id"] for r in got] == ["known"]


def _cohort_root(tables, param):
    rows = [
        action("young", "2024-03-01 1:00:00", user=1, kw="x"),
        action("old", "2024-03-01 1:00:00", user=2, click_cat=7),
        action("noage", "2024-03-01 1:00:00", user=3, kw="x", click_cat=7),
    ]
    users = _users((1, "a", "a", 20, "P", "C", "male"), (2, "b", "b", 60, "Q", "D", "female"),
                   (3, "c", "c", None, "P", "C", "male"))
    return tables(user_visit_action=(rows, ACTION_DDL), user_info=users,
                  analysis_task=([task(1, json.dumps(param))], TASK_DDL))


@pytest.mark.parametrize("param,kept", [
    ({}, {"young", "old", "noage"}),
    ({"startAge": ["10"]}, {"young", "old", "noage"}),
    ({"startAge": ["10"], "endAge": ["30"]}, {"young"}),
    ({"professionals": ["P, Z"]}, {"young", "noage"}),
    ({"sex": ["female", "male"]}, {"old"}),
    ({"keywords": ["x"]}, {"young", "noage"}),
    ({"categoryIds": ["7,n/a"]}, {"old", "noage"}),
    ({"cities": ["c"]}, set()),
])
def test_cohort_filter(spark, tables, param, kept):
    root = _cohort_root(tables, param)
    got = {r["session_id"] for r in sessions.session_cohort_filter(spark, root, 1).collect()}
    assert got == kept


def test_length_buckets_at_their_edges(spark):
    lengths = [0, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    steps = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    rows = [(f"s{i}", lengths[i] if i < len(lengths) else None, steps[i] if i < len(steps) else 1)
            for i in range(len(lengths) + 1)]
    kept = spark.createDataFrame(rows, "session_id string, visit_length bigint, step_length bigint")
    r = sessions.length_stats(kept).first().asDict()
    n = len(rows)
    assert r["session_count"] == n
    two = ((200 * 2 + n) // (2 * n)) / 100
    one = ((200 * 1 + n) // (2 * n)) / 100
    for b, _, _ in sessions.DURATION_BUCKETS[:-1]:
        assert r[f"visit_length_{b}_ratio"] == two
    assert r["visit_length_30m_ratio"] == one
    assert r["step_length_60_ratio"] == one
    assert r["step_length_1_3_ratio"] == ((200 * 9 + n) // (2 * n)) / 100


def test_length_stats_without_sessions_is_one_row_of_nulls(spark):
    kept = spark.createDataFrame([], "session_id string, visit_length bigint, step_length bigint")
    r = sessions.length_stats(kept).collect()
    assert len(r) == 1 and r[0]["session_count"] == 0 and r[0]["visit_length_1s_3s_ratio"] is None


def _kept_by_hour(spark, counts):
    rows = []
    for hour, n in counts.items():
        for i in range(n):
            rows.append((f"h{hour}-{i}", dt.datetime(2024, 3, 1, hour, i % 60, 0), [], []))
    return spark.createDataFrame(rows, "session_id string, start_time timestamp, "
                                       "search_keywords array<string>, click_category_ids array<bigint>")


def test_quotas_and_exact_stratified_sample(spark):
    kept = _kept_by_hour(spark, {9: 7, 10: 2, 11: 1})
    q = {(r["hour"]): r["quota"] for r in sessions.sample_quotas(kept, 5).collect()}
    assert q == {9: 3, 10: 1, 11: 0}
    sample = sessions.stratified_sample(kept, sessions.sample_quotas(kept, 5), seed=3)
    per_hour = {r["hour"]: r["n"] for r in sample.groupBy("hour").agg(F.count("*").alias("n")).collect()}
    assert per_hour == {9: 3, 10: 1}
    again = sessions.stratified_sample(kept, sessions.sample_quotas(kept, 5), seed=3)
    assert sorted(r["session_id"] for r in sample.collect()) == sorted(r["session_id"] for r in again.collect())


def test_category_counts_every_role_and_list_item(spark):
    rows = [action("s", "2024-03-01 1:00:00", click_cat=5),
            action("s", "2024-03-01 1:00:01", order_cats="5, 6,,6,n/a"),
            action("s", "2024-03-01 1:00:02", pay_cats="9")]
    acts = spark.createDataFrame(rows, ACTION_DDL)
    got = {r["category_id"]: (r["click_count"], r["order_count"], r["pay_count"])
           for r in sessions.category_counts(acts).collect()}
    assert got == {5: (1, 1, 0), 6: (0, 2, 0), 9: (0, 0, 1)}


def test_top_session_details_list_each_action_once(spark, tables):
    rows = [action("s", "2024-03-01 1:00:00", click_cat=1), action("s", "2024-03-01 1:00:01", click_cat=2),
            action("t", "2024-03-01 1:00:00", click_cat=2)]
    users = _users((1, "a", "a", 20, "P", "C", "male"))
    root = tables(user_visit_action=(rows, ACTION_DDL), user_info=users,
                  analysis_task=([task(1, "{}")], TASK_DDL))
    top = sessions.top10_session(spark, root, 1).collect()
    assert {(r["category_id"], r["session_id"]) for r in top} == {(1, "s"), (2, "s"), (2, "t")}
    details = sessions.top_session_details(spark, root, 1).collect()
    assert len(details) == 3


def test_task_outputs_with_no_kept_sessions(spark, tables):
    rows = [action("s", "2024-03-01 1:00:00", click_cat=1)]
    users = _users((1, "a", "a", 20, "P", "C", "male"))
    root = tables(user_visit_action=(rows, ACTION_DDL), user_info=users,
                  analysis_task=([task(1, '{"sex": ["female"]}')], TASK_DDL))
    out = f"{root}/out"
    assert sessions.top10_category(spark, root, 1, out_dir=out).count() == 0
    assert sessions.top_session_details(spark, root, 1, out_dir=out).count() == 0
    assert sessions.session_length_stats(spark, root, 1).first()["session_count"] == 0


def test_rerun_with_an_empty_result_clears_the_task_rows(spark, tables, scratch):
    users = _users((1, "a", "a", 20, "P", "C", "male"))
    out = f"{scratch}/rerun-out"
    first = tables(user_visit_action=([action("s", "2024-03-01 1:00:00", click_cat=1)], ACTION_DDL),
                   user_info=users, analysis_task=([task(1, "{}"), task(2, "{}")], TASK_DDL))
    assert sessions.top10_category(spark, first, 1, out_dir=out).count() == 1
    assert sessions.top10_category(spark, first, 2, out_dir=out).count() == 1
    later = tables(user_visit_action=([action("s", "2024-03-01 1:00:00", user=9)], ACTION_DDL),
                   user_info=users, analysis_task=([task(1, "{}")], TASK_DDL))
    assert sessions.top10_category(spark, later, 1, out_dir=out).count() == 0
    assert spark.read.parquet(f"{out}/top10_category").where("task_id = 2").count() == 1


def test_many_seeds_draw_as_each_alone(spark, tables):
    rows = [action(f"s{i}", f"2024-03-0{1 + i % 2} {i % 3}:00:0{j}") for i in range(60) for j in range(1 + i % 2)]
    root = tables(user_visit_action=(rows, ACTION_DDL), user_info=_users((1, "a", "a", 20, "P", "C", "male")), analysis_task=([task(1, "{}")], TASK_DDL))
    seeds = [5, 3, 5, *range(100, 140)]
    many = sessions.session_sample_details_by_seed(spark, root, seeds, 1, n=20, out_dir=f"{root}/out").collect()
    assert {r["seed"] for r in many} == set(seeds)
    for seed in (3, 5):
        alone = sessions.session_sample_details(spark, root, 1, n=20, seed=seed, out_dir=f"{root}/{seed}")
        same = [[r[c] for c in alone.columns] for r in many if r["seed"] == seed]
        assert sorted(map(str, map(list, alone.collect()))) == sorted(map(str, same))
    draws = {r["session_id"]: r["draws"] for r in spark.read.parquet(f"{root}/out/session_draw_counts").collect()}
    quotas = {(str(r["date"]), r["hour"]): r["quota"] / r["hour_count"] for r in sessions.session_sample_quotas(spark, root, 1, n=20).collect()}
    assert len(draws) == 60
    for i in range(60):
        expected = quotas[f"2024-03-0{1 + i % 2}", i % 3] * len(set(seeds))
        assert abs(draws[f"s{i}"] - expected) < 5 * (expected + 1) ** 0.5
