"""Page reach from stored summaries against exact counts. All views are made up."""

from __future__ import annotations

import datetime as dt
import random

from clickscope.plans import reach

from .conftest import NEWS_DDL


def _exact(rows):
    seen = {}
    for date, _, user, page, _, action in rows:
        if action == "view" and date != "soon":
            seen.setdefault((dt.date.fromisoformat(date), page), set()).add(user)
    out = {}
    for end in {d for d, _ in seen}:
        for page in {p for _, p in seen}:
            counts = [len(set().union(*[seen.get((end - dt.timedelta(i), page), set()) for i in range(n)])) for n in (1, 7, 30)]
            if counts[2]:
                out[end, page] = counts
    return out


def test_reach_is_near_the_exact_count_and_days_load_alone(spark, tables, scratch):
    rng = random.Random(2)
    rows = [(f"2024-0{3 + d // 28}-{d % 28 + 1:02}", 0, rng.choice([None, *range(3000 if p == 1 else 9)]), rng.choice([p, None]), "x", rng.choice(["view", "view", "View"]))
            for d in (0, 1, 5, 20, 33, 40) for p in (1, 2) for _ in range(1500)] + [("soon", 0, 1, 1, "x", "view")]
    root, out = tables(news_access=(rows, NEWS_DDL)), f"{scratch}/reach"
    read = lambda: {(r["date"], r["pageid"]): [r["reach_1d"], r["reach_7d"], r["reach_30d"]] for r in reach.page_reach_by_period(spark, root, out).collect()}
    got, want = read(), _exact(rows)
    assert set(got) == set(want)
    for key, counts in want.items():
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(got[key], counts)), (key, got[key], counts)
    reach.store_daily_visitors(spark.read.parquet(f"{root}/news_access.parquet"), f"{out}/page_daily_visitors", ["2024-03-02"])
    again = reach.reach_by_period(spark.read.schema(reach.SUMMARY_SCHEMA).parquet(f"{out}/page_daily_visitors")).collect()
    assert {(r["date"], r["pageid"]): [*r][2:] for r in again} == got
