"""Importance resampling by a target collection against a plain re-computation. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickscope.llm import importance

ROWS = "doc_id long, text string, rank string, score int"


def _texts(n: int) -> list[tuple]:
    rng = random.Random(6)
    words = ["river", "Stone", "déjà", "x9", "ÉTÉ", "a" * 70, "table", "often", "ſ", "K"]
    rows = [(i, rng.choice([" ", "-", "\n\t", "\x7f"]).join(rng.choice(words[i % 3:]) for _ in range(rng.randint(0, 60))), "clash", 0) for i in range(n)]
    return rows + [(n, None, "clash", 0), (n + 1, "", "clash", 0), (n + 2, "word " * 50_000, "clash", 0)]


def _features(text: str | None, least: int, most: int) -> tuple[int, list[int]]:
    words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500 for n in range(least, most + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("least,most", [(1, 1), (1, 3), (2, 2)])
def test_draw_equals_a_plain_computation(spark, least, most):
    rows, target = _texts(400), ["river table", "often - river", None]
    corpus, wanted = Counter(), Counter()
    for side, texts in ((corpus, [r[1] for r in rows]), (wanted, target)):
        for text in texts:
            side.update(_features(text, least, most)[1])
    ratio = lambda b: (wanted[b] + 1) * (corpus.total() + 500) / ((corpus[b] + 1) * (wanted.total() + 500))
    want, able = {}, []
    for i, text, *_ in rows:
        n, buckets = _features(text, least, most)
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        able += [i] * (n >= 20)
    for rank, i in enumerate(sorted(able, key=lambda i: (-want[i][2], i))[:len(able) * 30 // 100]):
        want[i][3] = rank + 1
    got = importance.draw_like_target(spark.createDataFrame(rows, ROWS), spark.createDataFrame([(t,) for t in target], "text string"),
                                      percent=30, least=least, most=most, buckets=500).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == want and len(got) == len(want)


def test_ties_go_to_the_smaller_id(spark):
    ids = [-(2**62), -3, 0, 5, 7, 2**62]
    docs = spark.createDataFrame([(i, "same words " * 20) for i in ids] + [(None, "same words " * 20)], "doc_id long, text string")
    scored = docs.select("doc_id", F.lit(1).cast("long").alias("score"))
    assert importance.highest_cut(scored, "score", 6) == 1
    early = scored.where("doc_id is not null").withColumn("early", F.bitwise_not("doc_id"))
    for k in (1, 3, 6):
        assert ~importance.highest_cut(early, "early", k) == ids[k - 1]
    assert importance.highest_cut(early, "early", 7) is None
    drawn = importance.draw_like_target(docs, docs, percent=100)
    assert sorted(r["rank"] or 0 for r in drawn.collect()) == [0, 1, 2, 3, 4, 5, 6]


def test_cut_counts_repeated_values(spark):
    values = np.random.default_rng(3).integers(-50, 50, 2000).tolist()
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for k in (1, 700, 2000):
        assert importance.highest_cut(rows, "v", k) == sorted(values, reverse=True)[k - 1]


def test_empty_tables_are_drawn_from(spark):
    none, some = spark.createDataFrame([], ROWS), spark.createDataFrame(_texts(30), ROWS)
    assert importance.draw_like_target(none, some).count() == 0
    drawn = importance.draw_like_target(some, none, percent=100).collect()
    assert len(drawn) == 33 and sum(r["rank"] is not None for r in drawn) == sum(_features(t, 1, 1)[0] >= 20 for _, t, *_ in _texts(30))
