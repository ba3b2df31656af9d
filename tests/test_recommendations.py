"""Recommendations keep to a user's taste, skip what the user knows and are never short. All actions are made up."""

from __future__ import annotations

import random

import numpy as np
from clickscope.plans import recommendations

from .conftest import ACTION_DDL


def _click(user, product, orders=None, pays=None):
    return ("2024-03-01", user, "s", None, None, None, None, product, None, orders, None, pays, None)


def test_users_get_unseen_products_of_their_own_group(spark, tables):
    rng = random.Random(1)
    seen = {u: set(rng.sample(range(40), 20)) for u in range(400)}
    group = lambda u: u // 200 * (10**12)  # ids beyond 32 bits
    rows = [_click(10**11 + u, group(u) + p) for u, own in seen.items() for p in own]
    rows = [r for r in rows for _ in range(rng.randint(1, 2))]
    got = recommendations.user_product_recommendations(spark, tables(user_visit_action=(rows, ACTION_DDL))).collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r["user_id"] - 10**11, []).append((r["rank"], r["product_id"], r["score"]))
    assert set(by_user) == set(seen)
    right = 0
    for u, found in by_user.items():
        found.sort()
        assert [f[0] for f in found] == list(range(1, 11)) and len({f[1] for f in found}) == 10
        assert all(a[2] >= b[2] for a, b in zip(found, found[1:]))
        assert not {f[1] - group(u) for f in found} & seen[u]
        right += sum(0 <= f[1] - group(u) < 40 for f in found)
    assert right >= 0.9 * len(got)


def test_interest_counts_clicks_orders_and_payments(spark, tables):
    rows = [_click(1, 5), _click(1, 5), _click(1, None, " 5, x,,6", "6"), _click(None, 7), _click(2, None), _click(3, 8)]
    root = tables(user_visit_action=(rows, ACTION_DDL))
    got = {(r[0], r[1]): r[2] for r in recommendations.product_interest(spark.read.parquet(f"{root}/user_visit_action.parquet")).collect()}
    assert got == {(1, 5): 5.0, (1, 6): 8.0, (3, 8): 1.0}
    # Fewer than k products are left: user 1 knows all but one, user 3 all but two.
    left = recommendations.user_product_recommendations(spark, root).collect()
    assert sorted((r["user_id"], r["product_id"]) for r in left) == [(1, 8), (3, 5), (3, 6)]
    assert recommendations.user_product_recommendations(spark, tables(user_visit_action=([], ACTION_DDL))).count() == 0


def test_search_in_blocks_finds_each_users_best_untouched_products(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "USER_BLOCK", 50)
    monkeypatch.setattr(recommendations, "PRODUCT_BLOCK", 700)
    rng = np.random.default_rng(3)
    tastes, traits = rng.normal(size=(130, 4)).astype(np.float32), rng.normal(size=(1500, 4)).astype(np.float32)
    seen = [set(rng.choice(1500, 1499 if u == 7 else 1 + u, replace=False).tolist()) for u in range(130)]
    features = lambda m: spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(m)], "id int, features array<float>")
    touched = spark.createDataFrame([(u, p) for u, own in enumerate(seen) for p in own], "user int, product int")
    found = {}
    for r in recommendations.best_unseen(features(tastes), features(traits), touched, 5, 4).collect():
        found.setdefault(r["user"], []).append((-r["rating"], r["product"]))
    for u, scores in enumerate(tastes @ traits.T):
        best = [p for p in np.argsort(-scores).tolist() if p not in seen[u]][:5]
        assert [p for _, p in sorted(found[u])][:5] == best
