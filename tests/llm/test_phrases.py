"""Collocations against a plain count of all phrases. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clickscope.llm import phrases

ROWS = "doc_id long, text string, lang string, phrase string, n string"


def _texts(n: int) -> list[tuple]:
    rng = random.Random(8)
    common, pairs = ["the", "of", "Été", "x", "a-b"], ["red fox", "new york city", "à la carte menu", "the end"]
    rows = []
    for i in range(n):
        parts = [rng.choice(common if rng.random() < 0.7 else pairs) for _ in range(rng.randint(0, 40))]
        rows.append((i, "".join(p + rng.choice([" ", " ", "\t", "  ", ". ", ",", "\n"]) for p in parts), rng.choice(["en", "en", None, "fr"]), "clash", "clash"))
    return rows + [(n, None, "en", "", ""), (n + 1, "", None, "", ""), (n + 2, "Red fox " * 30_000, "en", "", ""), (n + 3, " .;", "de", "", "")] + rows[:3]


def _plain(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            count.update(tuple(words[i:i + k]) for k in range(longest + 1) for i in range(len(words) - max(k, 1) + 1))
    found = []
    for lang, count in counts.items():
        able = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in able.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and 100 * a >= 50 * count[p[i:j]]}
        scored = []
        for p, a in able.items():
            score, _, l, r = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            scored += [(-score, -a, " ".join(p).encode(), l, r)] * (p not in inner)
        found += [(lang, i + 1, s[2].decode(), -s[1], s[3], s[4], count[()], -s[0]) for i, s in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.mark.parametrize("longest,least,sample,top", [(3, 10, 0.2, 2000), (4, 3, 0.5, 7), (2, 5, 0.0, 2000)])
def test_collocations_equal_a_plain_count(spark, longest, least, sample, top):
    rows = _texts(300)
    got = phrases.collocations(spark.createDataFrame(rows, ROWS).repartition(5), longest, least, top=top, sample=sample)
    want = _plain(rows, longest, least, top)
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 10


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], ROWS)).count() == 0
