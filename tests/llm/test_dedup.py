"""Repeated strings, near-copy groups, near vectors and benchmark matches against brute force. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from clickscope.llm import decontaminate, embeddings, repeats, similar


def _texts(seed: int, n: int = 60) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    base = [" ".join(word() for _ in range(80)) for _ in range(4)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "One  TWO"), (5, "x" * 5000), (6, "x" * 120)]
    for i in range(7, n):
        words = base[i % 4].split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = word()
        cut = rng.randrange(len(words))
        rows.append((i, " ".join(words) if i % 3 else " ".join(words[cut:] + [word() for _ in range(9)])))
    return rows + [(n, rows[8][1]), (n + 1, rows[8][1])]


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, point string, start int")


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_strings_match_brute_force(spark, seed):
    rows = _texts(seed)
    got = {r["doc_id"]: r for r in repeats.drop_repeated_strings(_frame(spark, rows)).collect()}
    seen: set[bytes] = set()
    for i, text in sorted(rows):
        raw = (text or "").encode()
        own = [raw[j:j + 50] for j in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for j, s in enumerate(own):
            if s in seen:
                gone[j:j + 50] = True
        seen.update(own)
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(raw, gone) if not g)
        assert sum(s["end"] - s["start"] for s in got[i]["spans"]) == gone.sum()


@pytest.mark.parametrize("k,num", [(4, 85), (5, 80), (2, 50)])
def test_near_copy_groups_match_brute_force(spark, k, num):
    rows = _texts(3, 90)
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = similar.linked_groups(_frame(spark, rows), k, num, 100).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(6, 8))
    v = [*(centers[i % 6] + rng.normal(size=8) * 0.12 * (i % 4) for i in range(120)), centers[0] * 1e-200, centers[0] * 1e200]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8, [1.0, 2.0]]
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)] + [(1000 + i, r) for i, r in enumerate(odd)]
    got = {r["vec_id"]: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([r / np.abs(r).max() for r in v])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    reach = np.linalg.matrix_power(near.astype(float), 64) > 0
    for i in range(len(v)):
        assert (got[i]["n_links"], got[i]["component_id"]) == (near[i].sum() - 1, np.flatnonzero(reach[i])[0])
    assert all((got[1000 + i]["n_links"], got[1000 + i]["kept"]) == (0, True) for i in range(len(odd)))


def test_near_vectors_are_compared_in_rounds_that_move_few_blocks(spark, monkeypatch):
    for name, value in (("BLOCK", 16), ("GROUPS", 4), ("ROUND_BLOCKS", 1)):
        monkeypatch.setattr(embeddings, name, value)
    rounds, links = [], embeddings._links
    monkeypatch.setattr(embeddings, "_links", lambda *a: rounds.append(links(*a)) or rounds[-1])
    v = np.random.default_rng(3).normal(size=(150, 3)).astype(np.float32)
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(v)], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r["n_links"] for r in embeddings.near_vectors(vectors).collect()}
    unit = v.astype(float) / np.linalg.norm(v.astype(float), axis=1)[:, None]
    assert len(rounds[0]) == 3 and got == dict(enumerate((unit @ unit.T >= 0.95).sum(axis=1) - 1))


def test_vectors_of_every_length_are_joined(spark):
    rows = [(5, [1.0, 0.0]), (3, [2.0, 0.01]), (1, [0.0, 1.0]), (7, [1.0, 2.0, 3.0]), (8, [1.0, 2.0, 3.0]), (9, [1.0, 2.0, 3.1]), (None, [1.0, 0.0])]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {tuple(r)[:3] for r in got} == {(5, 1, 3), (3, 1, 3), (1, 0, 1), (7, 2, 7), (8, 2, 7), (9, 2, 7), (None, 0, None)} and len(got) == len(rows)


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [" ".join(word() for _ in range(n)) for n in (12, 40, 41, 90)]
    edited = items[3].split()
    edited[45] = "changed"
    clean = " ".join(word() for _ in range(300))
    docs = [(0, clean), (1, f"{clean} {items[0].upper()}, {clean}"), (2, items[1]), (3, f"{clean}\n{' '.join(edited)}"), (4, None), (5, ""), (6, "a b")]
    got = decontaminate.benchmark_matches(_frame(spark, docs), spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(1, 0), (2, 1), (3, 3)}


def test_fingerprints_within_the_radius_are_all_found():
    rng = np.random.default_rng(1)
    items = decontaminate.Items([(i, " ".join(str(x) for x in rng.integers(0, 999, 30))) for i in range(50)])
    prints = items.prints[rng.integers(0, 50, 400)].copy()
    for i in range(len(prints)):
        for bit in rng.choice(64, rng.integers(0, 30), replace=False):
            prints[i] ^= np.uint64(1) << np.uint64(bit)
    window, item = items.near(26, prints)
    want = np.argwhere(np.bitwise_count(prints[:, None] ^ items.prints[None, :]) <= decontaminate.RADIUS)
    assert {*zip(window.tolist(), item.tolist())} == {tuple(w) for w in want.tolist()}


def test_empty_tables(spark):
    none = _frame(spark, [])
    assert repeats.drop_repeated_strings(none).count() == 0
    assert similar.linked_groups(none).count() == 0
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert decontaminate.benchmark_matches(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
