"""Site, device and keyword reports and the text corpus on hand-built rows (made up for the tests)."""

from __future__ import annotations

from clickscope.functions.ratios import rounded_ratio
from clickscope.plans import corpus, logs, site

from .conftest import NEWS_DDL

DAY = "2024-03-15"


def _news(*rows):
    return ([(DAY, 0, u, p, "s", a) for u, p, a in rows], NEWS_DDL)


def test_visitors_count_anonymous_views_once(spark, tables):
    root = tables(news_access=_news((7, 1, "view"), (7, 1, "view"), (None, 1, "view"), (None, 1, "view"),
                                    (8, 1, "View"), (9, 1, "view ")))
    assert [(r["pageid"], r["uv"]) for r in site.daily_page_visitors(spark, root, DAY).collect()] == [(1, 2)]


def test_bounce_rate_is_users_over_views(spark, tables):
    root = tables(news_access=_news((1, 1, "view"), (2, 1, "view"), (2, 2, "view"), (2, 3, "view")))
    r = site.daily_bounce_rate(spark, root, DAY).first()
    assert (r["one_view_users"], r["signed_in_views"], r["bounce_rate"]) == (1, 4, 0.25)


def test_registration_rate_without_rows(spark, tables):
    root = tables(news_access=_news((1, 1, "view")))
    r = site.daily_registration_rate(spark, root, "2024-01-01").first()
    assert (r["registrations"], r["anonymous_views"], r["registration_rate"]) == (0, 0, None)


def test_rounded_ratio_half_up(spark):
    df = spark.createDataFrame([(3, 200), (29, 200), (1, 0), (1, 3)], "n bigint, d bigint")
    assert [r[0] for r in df.select(rounded_ratio("n", "d")).collect()] == [0.02, 0.15, None, 0.33]


def test_device_lines(spark, tables):
    lines = ["1000\tAbC\t5\t7\r", "2000\tabc \t1\t1", "3000\tx\t-1\t1", "4000\tx\tn/a\t1", "", "5\ty\t1",
             " 6000\ty\t2\t3"]
    root = tables(device_log=([(s,) for s in lines], "line string"))
    got = {r["device_id"]: (r["up_total"], r["down_total"]) for r in logs.device_traffic(spark, root).collect()}
    assert got == {"abc": (6, 8), "y": (2, 3)}
    t = logs.device_traffic_totals(spark, root).first()
    assert (t["valid_lines"], t["skipped_lines"], t["up_total"]) == (3, 4, 8)


def test_keyword_top3_counts_distinct_users(spark, tables):
    lines = ["d k1 1", "d k1 1", "d k1 2", "d k2 3", "d K1 4", "d two words 5", "d k3", "", "d k4  6"]
    root = tables(keyword_log=([(s,) for s in lines], "line string"))
    got = [(r["keyword"], r["uv"], r["rank"]) for r in logs.daily_keyword_top3(spark, root).orderBy("rank").collect()]
    assert got == [("k1", 2, 1), ("K1", 1, 2), ("k2", 1, 3)]


def test_words_and_lines(spark, tables):
    docs = [(1, "a b\nb  c\n"), (2, "a b\nb  c\n"), (3, ""), (4, "x\r\n\nx")]
    root = tables(documents=(docs, "doc_id bigint, text string"))
    words = {r["word"]: r["count"] for r in corpus.word_count_file(spark, root).collect()}
    assert words == {"a": 2, "b": 4, "c": 2, "x\r": 1, "x": 1}
    lines = {r["line"]: r["occurrences"] for r in corpus.document_line_counts(spark, root).collect()}
    assert lines == {"a b": 2, "b  c": 2, "x\r": 1, "": 1, "x": 1}


def test_rounded_ratio_matches_decimal_half_up(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(9)
    pairs = [(rng.randint(0, 5000), rng.randint(1, 5000)) for _ in range(3000)] + [(k, 200) for k in range(0, 400)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = {(r["n"], r["d"]): r["q"] for r in df.select("n", "d", rounded_ratio("n", "d").alias("q")).collect()}
    for n, d in pairs:
        want = float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[(n, d)] == want, (n, d)
