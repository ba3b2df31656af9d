"""Page conversion and regional product ranking on hand-built rows."""

from __future__ import annotations

import json

from clickscope.plans import pageflow

from .conftest import ACTION_DDL, TASK_DDL, action, task


def _flows(spark, tables, flow):
    rows = []
    for s, pages in {"a": [1, 2, 3], "b": [1, 4, 2], "c": [2, 3]}.items():
        for i, p in enumerate(pages):
            rows.append(action(s, f"2024-03-01 10:00:0{i}", page=p))
    rows.append(action("a", None, page=3))
    return tables(user_visit_action=(rows, ACTION_DDL),
                  analysis_task=([task(1, json.dumps({"targetPageFlow": [flow]}), "page")], TASK_DDL))


def test_conversion_rates(spark, tables):
    root = _flows(spark, tables, "1,2,3")
    got = [(r["step"], r["transition_count"], r["conversion_rate"])
           for r in pageflow.page_conversion_task(spark, root, 1, out_dir=f"{root}/out").orderBy("step").collect()]
    assert got == [(1, 1, 0.5), (2, 2, 2.0)]


def test_missing_hops_give_zero_and_null(spark, tables):
    root = _flows(spark, tables, "1,5,6")
    got = [(r["transition_count"], r["conversion_rate"])
           for r in pageflow.page_conversion_task(spark, root, 1, out_dir=f"{root}/out").orderBy("step").collect()]
    assert got == [(0, 0.0), (0, None)]


def test_short_flow_gives_no_rows(spark, tables):
    root = _flows(spark, tables, "1")
    assert pageflow.page_conversion_task(spark, root, 1, out_dir=f"{root}/out").count() == 0


def test_repeated_hop_is_reported_twice(spark, tables):
    root = _flows(spark, tables, "2,3,2,3")
    got = [r["transition_count"] for r in pageflow.page_transitions(spark, root, flow=[2, 3, 2, 3])
           .orderBy("step").collect()]
    assert got == [2, 0, 2]


def test_transitions_equal_a_brute_force_count(spark, tables):
    import random

    rng = random.Random(5)
    rows = []
    for s in range(30):
        for _ in range(rng.randint(1, 15)):
            sec = rng.randint(0, 20)
            time = None if rng.random() < 0.1 else f"2024-03-01 10:00:{sec:02d}"
            page = None if rng.random() < 0.1 else rng.randint(1, 4)
            rows.append(action(f"s{s}", time, page=page))
    root = tables(user_visit_action=(rows, ACTION_DDL))
    flow = [1, 2, 3, 1, 2]
    pairs = {}
    by_session = {}
    for r in rows:
        if r[4] is not None and r[3] is not None:
            by_session.setdefault(r[2], []).append((r[4], r[3]))
    for acts in by_session.values():
        acts.sort()
        for (_, a), (_, b) in zip(acts, acts[1:]):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
    want = [pairs.get((a, b), 0) for a, b in zip(flow, flow[1:])]
    got = [r["transition_count"] for r in pageflow.page_transitions(spark, root, flow=flow).orderBy("step").collect()]
    assert got == want
