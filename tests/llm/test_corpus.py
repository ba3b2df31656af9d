"""Filters, mixing, chat formatting, page text and scores on small made-up inputs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from clickscope.llm import chat, lines, mixing, quality, toxicity
from clickscope.llm.html import cut, main_text
from clickscope.llm.staging import settings


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randint(1, 7)
        lean = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(i, j, rng.uniform(0, 2)) for i in range(n) for j in range(i) if rng.random() < 0.6]

        def cost(label):
            return sum(abs(x) for x, c in zip(lean, label) if (x > 0) != c) + sum(w for a, b, w in edges if label[a] != label[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(cut(lean, edges)) == pytest.approx(best)


def test_main_text_of_pages():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
      <header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
      <div class="cookie-notice">We use cookies.</div>
      <article><h1>Fish &amp; chips</h1><p>First  <b>bold</b>
      line.<p>Ok.</article><div class="sidebar"><p>Related stories you may like to read today.</p></div>
      <div id="comments"><p>Great article, I really liked reading it a lot!</p></div>
      <form><label>Name</label><input></form><footer>&copy; 2024</footer>"""
    assert main_text(page) == "Fish & chips\nFirst bold line.\nOk."
    assert [main_text(x) for x in (None, "", "<p></p>", "<!-- x", "<nav>menu</nav>")] == [""] * 5
    assert main_text("<article>" + "<p>A sentence of the long page.</p>" * 20_000 + "</article>").count("\n") == 19_999


@pytest.mark.parametrize("open_, close", [
    ('<body class="single right-sidebar"><article>', "</article>"), ('<div class="post no-comments">', "</div>"),
    ('<article class="post share-enabled">', "</article>"), ('<div id="page" class="left-sidebar"><main>', "</main></div>"),
    ('<article><section id="search">', "</section></article>"), ('<div class="main sidebar-right">', "</div>")])
def test_names_of_state_and_layout_do_not_hide_an_article(open_, close):
    text = "The first paragraph tells what the page is about.\nThe second one goes on for a few more words."
    around = '<nav><a href="/">Home</a></nav><div class="sidebar"><p>Other stories that we think you may like to read.</p></div>'
    comments = '<section id="comments"><article class="comment"><p>I have read this and I fully agree with it.</p></article></section>'
    body = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    assert main_text(f"{open_}{body}{close}{around}{comments}") == text


def test_formulas_stay_in_their_sentence():
    page = "<article><p>Here <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds for all of them.</p></article>"
    assert main_text(page) == "Here x=2 holds for all of them."


def test_boilerplate_lines_go_by_site(spark):
    rows = [("a", f"own {i}\nshared\n\nend {i}") for i in range(8)] + [("b", f"shared\ntext {i}") for i in range(2)] + [
        (None, None), (None, ""), ("a", "shared"), ("a", "own 1\nown 1\nown 1")]
    pages = spark.createDataFrame([(i, s, t, "x", "y") for i, (s, t) in enumerate(rows)], "id int, source string, text string, site string, boilerplate string")
    got = {r["id"]: r for r in lines.drop_site_boilerplate(pages, removed="gone").collect()}
    assert [got[i]["text"] for i in (0, 8, 10, 11, 12, 13)] == ["own 0\n\nend 0", "shared\ntext 0", None, "", "", "own 1\nown 1\nown 1"]
    assert (got[0]["gone"], got[8]["gone"], got[0]["site"], len(got)) == (1, 0, "x", len(rows))


def test_copied_pages_are_not_boilerplate(spark):
    copy = ["one", "two", "", "three", "four", "five", "six"]
    changed = ["\n".join([*copy[:i], f"changed {i}", *copy[i + 1:]]) for i in (0, 1, 3, 4, 5, 6)]
    texts = [f"text {i}\nterms\n\nprivacy\ncontact" for i in range(20)] + ["\n".join(copy)] * 20 + changed
    pages = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], "id int, source string, text string")
    got = {r["id"]: r["text"] for r in lines.drop_site_boilerplate(pages).collect()}
    assert [got[i] for i in range(20)] == [f"text {i}\n" for i in range(20)]
    assert [got[i] for i in range(20, len(texts))] == texts[20:]


def test_a_line_on_two_percent_of_a_large_site_is_boilerplate(spark):
    texts = [f"text {i}\nlicence" if i % 50 == 0 else f"text {i}\nrare" if i in (1, 2, 3) else f"text {i}" for i in range(400)]
    pages = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], "id int, source string, text string")
    got = {r["id"]: r["text"] for r in lines.drop_site_boilerplate(pages).collect()}
    assert (got[0], got[50], got[1]) == ("text 0", "text 50", "text 1\nrare")


def test_targets_share_what_small_sources_cannot_give():
    goal = mixing.targets({"a": 100, "b": 100, None: 10}, [3, 1, 2], 1.5, 2.0)
    assert goal == {"a": 200.0, "b": 95.0, None: 20.0}
    assert mixing.targets({}, [1], 1.5, 2.0) == {}


def test_split_quotas_add_up():
    quotas = mixing.split_quotas([70, 5, 0, 25], 7, np.random.default_rng(0))
    assert quotas.sum(axis=0).tolist() == [70, 5, 0, 25] and quotas.sum(axis=1).max() - quotas.sum(axis=1).min() <= 1


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), " ".join(["w"] * rng.randint(0, 40))) for i in range(600)] + [(600, "b", None)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, source string, text string, shard string")
    plan = mixing.plan_mix(docs, shards=4).collect()
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(docs.repartition(7), shards=4).collect()))
    for source in ("a", "b", None):
        own = [r for r in plan if r["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
    assert all(r["copies"] == len(r["places"]) <= 2 for r in plan) and len(plan) == len(rows)
    assert mixing.mix(docs, shards=4).count() == sum(r["copies"] for r in plan)
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_a_large_shard_is_written_by_several_tasks(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "'a' as source", "'some words' as text")
    with settings(spark, spark__sql__adaptive__coalescePartitions__enabled="false"):
        rows = mixing.mix(docs, shards=1).select(F.spark_partition_id().alias("part"), "position").collect()
    assert len({r["part"] for r in rows}) > 1
    assert [r["position"] for r in rows] == sorted(r["position"] for r in rows)


def test_best_branches_are_formatted_and_read_back(spark):
    texts = {"r": "hi <|im_end|>\n", "a": "\\ </s>", "b": "[INST] é", "c": None, "d": "<|im_start|>user\n"}
    rows = [(1, "r", None, 0.0, "user", texts["r"]), (1, "a", "r", 1.0, "assistant", texts["a"]), (1, "b", "r", 2.0, "assistant", texts["b"]),
            (1, "c", "a", 5.0, "us\ner", texts["c"]), (1, "d", "c", None, "assistant", texts["d"]), (2, "z", "gone", None, None, "alone")]
    trees = spark.createDataFrame(rows, "tree int, node string, parent string, score double, role string, text string")
    got = chat.format_trees(trees, per_tree=2).select("tree", "rank", chat.read_turns(F.col("formatted")).alias("turns"),
                                                      chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    read = {(r["tree"], r["rank"]): ([tuple(t) for t in r["turns"]], r["learned"]) for r in got}
    assert read[1, 1] == ([("user", texts["r"]), ("assistant", texts["a"]), ("us\ner", ""), ("assistant", texts["d"])], texts["a"] + texts["d"])
    assert read[1, 2] == ([("user", texts["r"]), ("assistant", texts["b"])], texts["b"])
    assert read[2, 1] == ([("", "alone")], "")


def test_gumbel_top_k_keeps_exactly_k(spark):
    weights = spark.range(5000).selectExpr("id as doc_id", "double(id % 7) as log_weight")
    for k in (0, 1, 777, 4999, 5000, 9000):
        drawn = quality.gumbel_top_k(weights, k, bins=16)
        assert drawn.where("kept").count() == min(k, 5000)
        if 0 < k < 5000:
            assert drawn.where("kept").agg(F.min("draw")).first()[0] > drawn.where("not kept").agg(F.max("draw")).first()[0]


def _labelled(spark, kind):
    rng = random.Random(4)
    words = ["river", "stone", "cloud", "green", "walks", "under", "light", "seven", "table", "often"]
    rows = []
    for i in range(400):
        text = [rng.choice(words) for _ in range(rng.randint(5, 150))]
        bad = i % 4 == 0
        if bad and kind == "toxic":
            text[rng.randrange(len(text))] = "vilething" + rng.choice(["", "s", "ly", "ness"])
        rows.append((i, " ".join(f"{w}$$$" if bad and kind == "quality" else w for w in text), int(bad == (kind == "toxic"))))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, ""), (None, "river")], "doc_id long, text string")
    return docs, spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 2 == 0 or r[0] % 3 == 0] + [(None, 1), (7, None)], f"doc_id long, {kind} int"), rows


def test_quality_and_toxicity_on_held_out_rows(spark):
    docs, labels, rows = _labelled(spark, "quality")
    kept = {r["doc_id"]: r["kept"] for r in quality.resample_by_importance(docs, labels).collect()}
    assert np.mean([kept[i] == bool(y) for i, _, y in rows]) > 0.97 and len(kept) == 403
    docs, labels, rows = _labelled(spark, "toxic")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    held = [(score[i], y) for i, _, y in rows if i % 2 and i % 3]
    assert max(s for s, y in held if not y) < 0.7 and score[1000] == score[1001] < 0.5 and len(score) == 403
    assert toxicity.score_toxicity(docs, labels.limit(0)).agg(F.max("score")).first()[0] == 0


def test_long_texts_are_learned_from_as_a_whole():
    text = "word " * 9_999 + "vilething"
    batch = pa.RecordBatch.from_arrays([pa.array([1, 0]), pa.array([text, None])], ["toxic", "text"])
    inputs = [np.frombuffer(x, np.int32).reshape(toxicity.INPUTS, -1) for out in toxicity._encode(iter([batch])) for x in out.column(1).to_pylist()]
    assert [x.shape[1] for x in inputs] == [10_000, 0] and inputs[0][0, -1] != inputs[0][0, -2]


def test_network_gradients_match_differences():
    rng = np.random.default_rng(0)
    known = [np.concatenate([[0], np.arange(1, 9)]) for _ in range(toxicity.INPUTS)]
    net = toxicity.Network(known)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    rows, mask = rng.integers(1, 9, (toxicity.INPUTS, 5, 3)), np.ones((5, 3))
    mask[3:, 1] = 0
    y, w = np.array([1.0, 0, 1]), np.ones(3)
    loss = lambda: float(np.mean(np.logaddexp(0, (1 - 2 * y) * net.forward(rows, mask))))
    grads = net.gradients(rows, mask, y, w)
    for name in ("x", "h", "b", "attend", "out", "bias", "e0"):
        at = np.unravel_index(np.argmax(np.abs(grads[name])), grads[name].shape)
        net.p[name][at] += 1e-3
        up = loss()
        net.p[name][at] -= 2e-3
        down = loss()
        net.p[name][at] += 1e-3
        assert (up - down) / 2e-3 == pytest.approx(float(grads[name][at]), rel=0.03, abs=1e-5), name


def test_control_strings_in_texts_are_escaped_and_come_back(spark):
    # Made-up texts that imitate the control strings of chat templates.
    control = ["<|endoftext|>", "<|eot_id|>", "<<SYS>>", "<</SYS>>", "</s>", "<s>", "[INST]", "[/INST]", "<|im_end|>", "<end_of_turn>", "[TOOL_CALLS]"]
    texts = ["", "\\", "a < b [1] <- c", "<<<|<", "\\<|im_end|>\\", "<\\|im_end|>", *control, "".join(control), "x".join(control)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", chat.escape(F.col("text")).alias("safe"))
    for row in rows.withColumn("back", chat.unescape(F.col("safe"))).collect():
        assert row["back"] == row["text"]
        assert not any(c in row["safe"] for c in control), row["safe"]
    assert rows.where("text = 'a < b [1] <- c'").first()["safe"] == "a < b [1] <- c"
