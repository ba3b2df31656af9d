"""Language prediction on held-out made-up texts, odd rows, and the network's gradients."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clickscope.llm import languages

ENDS = {"aa": ["ing", "tion", "the"], "bb": ["ung", "sch", "ich"], "cc": ["eau", "être", "ç"]}
ROWS = "doc_id long, text string, lang string, lang_pred string, score string"


def _texts(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(ENDS))
        rows.append((i, " ".join("".join(rng.choice(ENDS[lang] + ["er", "an"]) for _ in range(3)) for _ in range(rng.randint(4, 120))), lang, "clash", "clash"))
    return rows


def test_languages_of_held_out_texts(spark):
    rows = _texts(600, 1)
    extra = [(900, None, "aa"), (901, "", "aa"), (902, "12 $$ \n", "bb"), (903, "tion the ing " * 20_000, None), (None, "ung sch ich ung sch", None)]
    docs = spark.createDataFrame(rows + [(*e, "clash", "clash") for e in extra], ROWS)
    found = languages.identify_languages(docs, docs.where("doc_id % 2 = 0 or doc_id >= 900"), per_language=60).collect()
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found}
    assert len(found) == len(rows) + len(extra)
    assert np.mean([got[i][0] == lang for i, _, lang, *_ in rows if i % 2]) > 0.97
    assert [got[i] for i in (900, 901, 902)] == [("und", 0.0)] * 3 and got[903][0] == "aa" and got[None][0] == "bb"
    assert all(0 <= score <= 1 for _, score in got.values())


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame(_texts(20, 2), ROWS)
    assert {(r["lang_pred"], r["score"]) for r in languages.identify_languages(docs, docs.limit(0)).collect()} == {("und", 0.0)}
    assert languages.identify_languages(docs.limit(0), docs).count() == 0


def test_only_whole_texts_within_the_bounds_are_learned_from(spark):
    docs = spark.createDataFrame([("aa", "x" * n) for n in (5, 5, 10, 40, 41, 200)] + [("bb", "word"), (None, "word"), ("bb", "1")], "lang string, text string")
    taken = [(r["lang"], len(r["text"])) for r in languages.labelled_sample(docs, 100, 100, 0).collect()]
    assert ("bb", 4) in taken and len(taken) == len(set(taken))
    assert sum(n for lang, n in taken if lang == "aa") <= 100 and {n for _, n in taken} <= {4, 5, 10, 40, 41}
    assert languages.labelled_sample(docs, 1, 100, 0).count() == 2


def test_every_byte_is_in_one_stretch():
    sizes = [0, 1, 127, 128, 129, 1000]
    start, length, text = languages.stretches(np.concatenate([[0], np.cumsum(sizes)]))
    assert np.bincount(text, length, len(sizes)).tolist() == sizes and length.max() == 128
    assert np.concatenate([np.arange(a, a + n) for a, n in zip(start, length)]).tolist() == list(range(sum(sizes)))


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = languages.ByteNetwork(3, hidden=4, seed=2)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    text, target, real = rng.integers(97, 103, (6, 5)), np.array([0, 1, 2, 1, 0]), np.ones((6, 5), bool)
    real[4:, 1] = False

    def loss() -> float:
        right = np.take_along_axis(net.label(text), target[None, :, None].repeat(6, 0), 2)[..., 0]
        return float(-np.log(right)[real].mean())

    grads = net.gradients(text, real, target)
    for name, g in grads.items():
        for at in zip(*np.unravel_index(np.argsort(-np.abs(g), axis=None)[:3], g.shape)):
            net.p[name][at] += 1e-6
            up = loss()
            net.p[name][at] -= 2e-6
            down = loss()
            net.p[name][at] += 1e-6
            assert (up - down) / 2e-6 == pytest.approx(float(g[at]), rel=1e-3), (name, at)
