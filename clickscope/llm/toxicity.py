"""Toxicity scores from a small bidirectional gated recurrent network.

Each word enters by its identity and by its first and last characters.  The
network reads overlapping windows of a text in both directions, and attention
pools each window into one score.  A text scores as its worst window does.
The model is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bytetext import SPACE_OR_MARK, span_hashes, text_chunks, words
from .staging import stage

#: Words in a window, and from one window's start to the next one's.
WINDOW, STEP = 64, 32
#: Labelled texts of each class to learn from, and bytes of them in total; only whole texts are taken.
TEXTS_PER_CLASS, BYTES_PER_CLASS = 1500, 10_000_000
#: A word or piece must be in this many training texts to count; others are unknown (0).
LEAST_TEXTS = 5

_BITS = 18
#: Inputs of a word: itself, its first four and six bytes, its last four bytes.
INPUTS = 4
DIM, HIDDEN = 8, 8
#: Logits of windows are cut to this size.
LIMIT = 20.0


def word_inputs(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets (INPUTS x words) of a chunk of texts, and each text's first word."""
    w = words(buf, offsets, SPACE_OR_MARK)
    spans = [(w.starts, np.minimum(w.starts + 4, w.ends)), (w.starts, np.minimum(w.starts + 6, w.ends)), (np.maximum(w.ends - 4, w.starts), w.ends)]
    hashes = [w.hashes, *(span_hashes(w.sums, a, b) for a, b in spans)]
    return np.stack([(h >> np.uint64(64 - _BITS)).astype(np.int32) for h in hashes]), w.first


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every window; together they cover each text, and a text without words has none."""
    counts = np.diff(first)
    per_text = np.where(counts > 0, np.maximum(1, -(-(counts - WINDOW) // STEP) + 1), 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = first[:-1][text] + nth * STEP
    return start, np.minimum(start + WINDOW, first[1:][text]), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """A bidirectional GRU with attention pooling; axis 0 of the recurrent weights is the direction."""

    def __init__(self, known: list[np.ndarray], seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.known = known  # for each input, bucket to row of the embedding table
        self.p = {f"e{i}": np.vstack([np.zeros((1, DIM)), rng.normal(0, 0.1, (k.max(), DIM))]).astype(np.float32) for i, k in enumerate(known)}
        self.p |= {"x": draw(2, DIM, 3 * HIDDEN), "h": draw(2, HIDDEN, 3 * HIDDEN), "b": np.zeros((2, 1, 3 * HIDDEN), np.float32),
                   "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}

    def forward(self, rows: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Logit of each window; ``rows`` is INPUTS x time x windows, ``mask`` time x windows."""
        p, (steps, n) = self.p, mask.shape
        x = sum(p[f"e{i}"][rows[i]] for i in range(INPUTS))
        both = np.stack([x, x[::-1]])
        real = np.stack([mask, mask[::-1]])[..., None]
        gates = np.matmul(both.reshape(2, steps * n, DIM), p["x"]).reshape(2, steps, n, 3 * HIDDEN) + p["b"][:, None]
        h, states, saved = np.zeros((2, n, HIDDEN), np.float32), np.empty((2, steps, n, HIDDEN), np.float32), []
        for t in range(steps):
            u, g = np.matmul(h, p["h"]), gates[:, t]
            rz = _sigmoid(g[..., :2 * HIDDEN] + u[..., :2 * HIDDEN])
            r, z = rz[..., :HIDDEN], rz[..., HIDDEN:] * real[:, t]  # padding leaves the state as it is
            c = np.tanh(g[..., 2 * HIDDEN:] + r * u[..., 2 * HIDDEN:])
            if keep:
                saved.append((h, r, z, c, u[..., 2 * HIDDEN:], rz[..., HIDDEN:]))
            h = h + z * (c - h)
            states[:, t] = h
        seen = np.concatenate([states[0], states[1, ::-1]], axis=-1)
        focus = np.where(mask > 0, seen @ p["attend"], -1e9)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", focus, seen)
        logit = pooled @ p["out"] + p["bias"]
        return (logit, (both, real, saved, seen, focus, pooled)) if keep else logit

    def gradients(self, rows: np.ndarray, mask: np.ndarray, target: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted cross-entropy, by back-propagation through time."""
        p, (steps, n) = self.p, mask.shape
        logit, (both, real, saved, seen, focus, pooled) = self.forward(rows, mask, keep=True)
        d = ((_sigmoid(logit) - target) * weight / weight.sum()).astype(np.float32)
        out = {"bias": d.sum(keepdims=True), "out": pooled.T @ d}
        d_pooled = d[:, None] * p["out"]
        d_focus = np.einsum("nh,tnh->tn", d_pooled, seen)
        d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
        out["attend"] = np.einsum("tn,tnh->h", d_focus, seen)
        d_seen = focus[..., None] * d_pooled + d_focus[..., None] * p["attend"]
        d_states = np.stack([d_seen[..., :HIDDEN], d_seen[::-1, :, HIDDEN:]])
        d_gates, d_h = np.zeros((2, steps, n, 3 * HIDDEN), np.float32), np.zeros((2, n, HIDDEN), np.float32)
        out["h"] = np.zeros_like(p["h"])
        for t in range(steps - 1, -1, -1):
            h, r, z, c, u, z_raw = saved[t]
            d_h = d_h + d_states[:, t]
            d_c = d_h * z * (1 - c * c)
            d_z = d_h * (c - h) * real[:, t] * z_raw * (1 - z_raw)
            d_r = d_c * u * r * (1 - r)
            d_gates[:, t] = np.concatenate([d_r, d_z, d_c], axis=-1)
            d_u = np.concatenate([d_r, d_z, d_c * r], axis=-1)
            out["h"] += np.matmul(h.transpose(0, 2, 1), d_u)
            d_h = d_h * (1 - z) + np.matmul(d_u, p["h"].transpose(0, 2, 1))
        flat = d_gates.reshape(2, steps * n, -1)
        out["b"] = flat.sum(axis=1, keepdims=True)
        out["x"] = np.matmul(both.reshape(2, steps * n, DIM).transpose(0, 2, 1), flat)
        d_both = np.matmul(flat, p["x"].transpose(0, 2, 1)).reshape(2, steps, n, DIM)
        d_x = (d_both[0] + d_both[1, ::-1]).reshape(-1, DIM)
        for i in range(INPUTS):
            table = np.zeros_like(p[f"e{i}"])
            np.add.at(table, rows[i].ravel(), d_x)
            table[0] = 0  # unknown words stay neutral
            out[f"e{i}"] = table
        return out

    def scores(self, inputs: np.ndarray, first: np.ndarray, at_once: int = 2048) -> tuple[np.ndarray, np.ndarray]:
        """Logit and text of every window of a chunk."""
        start, end, text = windows(first)
        rows = np.stack([k[x] for k, x in zip(self.known, inputs)])
        logits = np.empty(len(start), np.float32)
        for a in range(0, len(start), at_once):
            logits[a:a + at_once] = self.forward(*_cut(rows, start[a:a + at_once], end[a:a + at_once]))
        return logits, text


def _cut(rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows as INPUTS x time x windows, padded with unknown words, and the mask of real words."""
    place = start[None, :] + np.arange(min(WINDOW, int((end - start).max())))[:, None]
    mask = place < end[None, :]
    return np.where(mask, rows[:, np.minimum(place, rows.shape[1] - 1)], 0), mask.astype(np.float32)


def _highest(score: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` highest-scoring windows of every text."""
    order = np.lexsort((-score, text))
    own = text[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own) < count]


def train(texts: list[tuple[int, np.ndarray]], seed: int = 0, rounds: int = 8, batch: int = 256) -> tuple[Network, float, float]:
    """Fit the network to (label, inputs) pairs; also returns scale and shift from a text's worst logit to its log odds.

    Only a text is labelled, not its windows.  Each round learns from the worst
    window of every toxic text, and from the worst and some other windows of
    every clean one.  The first round ranks windows by their most telling word.
    A fifth of the texts are kept back for the scale.
    """
    rng = np.random.default_rng(seed)
    label = np.array([y for y, _ in texts], np.float32)
    learn = rng.random(len(texts)) < 0.8
    inputs = np.concatenate([x for _, x in texts], axis=1)
    known, telling = [], np.zeros(inputs.shape[1])
    for i in range(INPUTS):
        count = np.zeros((2, 1 << _BITS), np.int32)
        for (y, x), used in zip(texts, learn):
            if used:
                count[y, np.unique(x[i])] += 1
        row = np.zeros(1 << _BITS, np.int32)
        often = np.flatnonzero(count.sum(axis=0) >= LEAST_TEXTS)
        row[often] = np.arange(1, len(often) + 1)
        known.append(row)
        telling = np.maximum(telling, np.log((count[1] + LEAST_TEXTS) / (count[0] + LEAST_TEXTS))[inputs[i]])
    net = Network(known, seed)
    first = np.concatenate([[0], np.cumsum([x.shape[1] for _, x in texts])]).astype(np.int64)
    rows = np.stack([k[x] for k, x in zip(known, inputs)])
    start, end, text = windows(first)
    toxic, used = label[text] > 0, learn[text]
    logits = np.array([telling[a:b].max() for a, b in zip(start, end)], np.float32)
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    step = 0
    for round_ in range(rounds):
        worst, few = _highest(logits, text, 1), _highest(logits, text, 3)
        others = _highest(rng.random(len(text)), text, 3)
        use = np.concatenate([worst[toxic[worst]], few[~toxic[few]], others[~toxic[others]]])
        use = rng.permutation(use[used[use]])
        weight = np.where(toxic[use], 0.5 / max(1, toxic[use].sum()), 0.5 / max(1, (~toxic[use]).sum())) * len(use)
        rate = 0.01 if round_ < rounds // 2 else 0.003
        for a in range(0, len(use), batch):
            pick = use[a:a + batch]
            step += 1
            gradients = net.gradients(*_cut(rows, start[pick], end[pick]), toxic[pick].astype(np.float32), weight[a:a + batch])
            for k, g in gradients.items():
                m, v = moment[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                net.p[k] *= 1 - 0.1 * rate  # holds back what few texts support
                net.p[k] -= (rate * m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-5)
        logits, _ = net.scores(inputs, first)
    worst = np.full(len(texts), -LIMIT, np.float32)
    np.maximum.at(worst, text, np.clip(logits, -LIMIT, LIMIT))
    back = ~learn if (~learn).sum() >= 20 else np.ones(len(texts), bool)
    return net, *_calibrate(worst[back], label[back])


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a logistic regression of ``y`` on ``x``, slightly held towards scale 1."""
    scale, shift = 1.0, 0.0
    for _ in range(500):
        miss = 1 / (1 + np.exp(-(scale * x + shift))) - y
        scale -= 0.05 * (float((miss * x).mean()) + 0.01 * (scale - 1))
        shift -= 0.2 * float(miss.mean())
    return scale, shift


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word inputs of labelled texts."""
    for batch in batches:
        for a, b, buf, offsets in text_chunks(batch.column(1)):
            inputs, first = word_inputs(buf, offsets)
            out = [np.ascontiguousarray(inputs[:, x:y]).tobytes() for x, y in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(out, pa.binary())], ["toxic", "inputs"])


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   per_class: int = TEXTS_PER_CLASS, seed: int = 0) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; the score is the probability of label 1.

    ``labels`` (doc_id, toxic 0/1) holds the rows to learn from; at most
    ``per_class`` of each class, chosen by a hash of the id, are used, and fewer
    if they hold more than ``BYTES_PER_CLASS`` bytes.  They are learned from as a
    whole.  Only the text is an input.  Null and empty texts score as a text without any toxic
    window.  Without labels of both classes every score is the share of 1s (0
    if there are none).  Other columns are ignored.
    """
    known = labels.select(F.col(doc_id).alias("_l"), F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["_l"])
    pick = F.xxhash64(F.lit(seed), "_l")
    sample = known.where("toxic = 1").orderBy(pick, "_l").limit(per_class).union(known.where("toxic = 0").orderBy(pick, "_l").limit(per_class))
    sample = stage(sample, "toxic-labels")
    rows = docs.select(F.col(doc_id).alias("_d"), F.col(text).alias("text"))
    chosen = rows.join(F.broadcast(sample), F.col("_d") == F.col("_l")).where(F.octet_length("text") <= BYTES_PER_CLASS)
    total = F.sum(F.octet_length("text")).over(Window.partitionBy("toxic").orderBy(pick, "_l", "text"))
    chosen = chosen.withColumn("total", total).where(F.col("total") <= BYTES_PER_CLASS).select("toxic", "text")
    texts = [(r["toxic"], np.frombuffer(r["inputs"], np.int32).reshape(INPUTS, -1))
             for r in stage(chosen.mapInArrow(_encode, "toxic int, inputs binary"), "toxic-inputs").orderBy("toxic", "inputs").collect()]
    kinds = {y for y, _ in texts}
    if len(kinds) < 2:
        return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.lit(float(kinds == {1})).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(train(texts, seed))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, scale, shift = model.value
        for batch in batches:
            worst = np.full(batch.num_rows, -LIMIT, np.float32)
            for a, b, buf, offsets in text_chunks(batch.column(1)):
                logits, owner = net.scores(*word_inputs(buf, offsets))
                np.maximum.at(worst[a:b], owner, np.clip(logits, -LIMIT, LIMIT))
            odds = scale * worst.astype(np.float64) + shift
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Score every corpus document: doc_id, held_out, score, predicted.

    Labels are held out, and never learned from, where the CRC-32 of the id's
    digits leaves 1 when divided by 3.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, root, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, root, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
