"""Laws of the jobs on the shared tables: samples, approximations, skew variants, plans."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from clickscope.plans import actions, sessions, site

from .conftest import data_dir


def _root():
    return os.path.join(data_dir(), "sf0.01")


def test_bernoulli_sample_size_and_repeatability(spark):
    n = spark.read.parquet(f"{_root()}/user_visit_action.parquet").count()
    a = actions.action_bernoulli_sample(spark, _root(), 0.1, 5)
    k = a.count()
    assert abs(k - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert sorted(a.collect(), key=str) == sorted(actions.action_bernoulli_sample(spark, _root(), 0.1, 5).collect(), key=str)


def test_random_extract_meets_each_quota(spark):
    q = sessions.session_sample_quotas(spark, _root())
    s = sessions.session_random_extract(spark, _root())
    got = s.groupBy(F.to_date("start_time").alias("date"), F.hour("start_time").alias("hour")).count()
    j = q.join(got, ["date", "hour"], "left").select("quota", F.coalesce("count", F.lit(0)).alias("n"))
    assert j.where("quota != n").count() == 0
    assert s.select("session_id").distinct().count() == s.count()


def test_approximate_visitors_within_tolerance(spark):
    approx = site.approx_daily_page_visitors(spark, _root())
    exact = (spark.read.parquet(f"{_root()}/news_access.parquet").where("action = 'view'")
             .select("date", "pageid", "userid").distinct().groupBy("date", "pageid").count())
    j = approx.alias("a").join(exact.alias("e"), (F.col("a.date") == F.col("e.date"))
                               & F.col("a.pageid").eqNullSafe(F.col("e.pageid")))
    assert j.count() == approx.count() == exact.count()
    err = F.abs(F.col("approx_uv") - F.col("count")) / F.col("count")
    assert j.where(err > 0.15).count() == 0
    assert j.where(err > 0.05).count() <= 0.05 * j.count()


def test_clean_rows_plus_quarantine_equal_input(spark, scratch):
    out = f"{scratch}/clean"
    typed = actions.clean_user_visit_action(spark, _root(), out_dir=out).count()
    bad = spark.read.parquet(f"{out}/user_visit_action_quarantine").count()
    assert typed + bad == spark.read.parquet(f"{_root()}/user_visit_action.parquet").count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_scan(spark):
    df = sessions.session_summary(spark, _root(), "2024-03-10", "2024-03-12")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-03-10)" in plan


def test_partitioned_store_reads_only_the_wanted_dates(spark, scratch):
    out = f"{scratch}/store"
    df = actions.actions_partitioned_store(spark, _root(), "2024-03-10", "2024-03-12", out_dir=out)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2024-03-10" in plan
    folders = sorted(p for p in os.listdir(f"{out}/user_visit_action_by_date") if p.startswith("date="))
    assert len(folders) >= 31
    assert {r["date"] for r in df.select("date").distinct().collect()} == {"2024-03-10", "2024-03-11", "2024-03-12"}


def test_typed_actions_are_stored_by_date(spark, scratch):
    out = f"{scratch}/typed"
    actions.clean_user_visit_action(spark, _root(), out_dir=out).count()
    folders = [p for p in os.listdir(f"{out}/user_visit_action_typed") if p.startswith("date=")]
    assert len(folders) >= 31
