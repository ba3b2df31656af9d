"""The last event before a point in time, against a plain search. All rows are made up."""

from __future__ import annotations

import random

import pytest

from clickscope.plans.attribution import last_before


@pytest.mark.parametrize("within", [1, 7, 1000])
def test_last_event_equals_a_plain_search(spark, within):
    rng = random.Random(within)
    user = lambda: rng.choice([1, 1, 1, 2, 3, None])
    time = lambda: rng.choice([None, *range(-60, 60)])
    events = [(user(), time(), rng.randint(1, 5)) for _ in range(80)]
    points = [(i, user(), time()) for i in range(200)]
    got = last_before(spark.createDataFrame(points, "id int, user_id long, at long"), spark.createDataFrame(events, "user_id long, at long, ad_id long"),
                      "user_id", "ad_id", within)
    want = {}
    for i, u, t in points:
        near = [(e[1], -e[2]) for e in events if None not in (u, t, e[1]) and e[0] == u and 0 <= t - e[1] <= within]
        want[i] = -max(near)[1] if near else None
    rows = got.collect()
    assert {r["id"]: r["ad_id"] for r in rows} == want and len(rows) == len(points)


def test_a_busy_user_is_spread_over_stretches_of_time(spark):
    points = spark.range(5000).selectExpr("7L as user_id", "id * 10 as at")
    events = points.selectExpr("user_id", "at - 1 as at", "at as ad_id")
    plan = last_before(points, events, "user_id", "ad_id", 100)._jdf.queryExecution().toString()
    assert "hashpartitioning(user_id" in plan and "__stretch" in plan.split("hashpartitioning(user_id")[1][:40]
