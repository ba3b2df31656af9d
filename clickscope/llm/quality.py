"""Quality filter by importance resampling.

Two bag-of-n-grams models are counted over hashed n-grams: one of trusted
target texts, one of the whole raw corpus.  A document's log importance weight
is the log ratio of its probability under the two.  Adding Gumbel noise to the
weights and keeping the k largest draws k documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bytetext import BYTE_CODES, LOWER, PLACES, mix, running_sums, span_hashes, text_chunks
from .staging import stage

#: Hash buckets of the n-gram models.
BUCKETS = 1 << 16
#: Most labelled rows used to learn from; the raw model always counts every document.
MOST_LABELLED = 20_000
#: Events that every bucket is taken to have had in the target and as many as expected.
PRIOR = 20.0

#: Token classes: white space (no token), letters and digits and non-ASCII text, other marks.
_CLASS = np.full(256, 1, np.uint8)
_CLASS[[b for b in range(128) if not chr(b).isalnum()]] = 2
_CLASS[[0x20, *range(0x09, 0x0E)]] = 0

_AGAIN = np.uint64(0xA0761D6478BD642F)


def gram_buckets(buf: np.ndarray, offsets: np.ndarray, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every 1-gram and 2-gram of the texts, and the text each belongs to.

    Words and runs of punctuation are tokens.  A token that repeats the one
    before it counts as one shared "said again" event, whatever the token is.
    """
    kind = _CLASS[buf]
    change = np.ones(len(buf) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    h = span_hashes(running_sums(BYTE_CODES[LOWER[buf]]), starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    joined = text[1:] == text[:-1]
    pair = h[:-1] * PLACES[0] + h[1:] * PLACES[1]
    pair[h[1:] == h[:-1]] = _AGAIN
    grams = np.concatenate([h, mix(pair[joined])])
    return (grams >> np.uint64(40)).astype(np.int64) % buckets, np.concatenate([text, text[1:][joined]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        flags = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for a, b, buf, offsets in text_chunks(batch.column(0)):
            bucket, text = gram_buckets(buf, offsets)
            raw += np.bincount(bucket, minlength=BUCKETS)
            target += np.bincount(bucket[flags[a:b][text]], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])],
                                     ["bucket", "raw", "target"])


def log_ratios(docs: DataFrame, target_ids: DataFrame, text: str = "text", doc_id: str = "doc_id") -> np.ndarray:
    """Log ratio of target to raw probability of every n-gram bucket.

    ``target_ids`` (one column named like ``doc_id``, at most ``MOST_LABELLED``
    rows) is broadcast.  The counts reach the driver as one row per bucket.
    """
    marked = target_ids.select(F.col(doc_id).alias("_t")).distinct()
    rows = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("_d"))
    flagged = rows.join(F.broadcast(marked), F.col("_d") == F.col("_t"), "left")
    counts = (flagged.select("text", F.col("_t").isNotNull().alias("is_target"))
              .mapInArrow(_count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect())
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for r in counts:
        raw[r["bucket"]] = r["raw"]
        target[r["bucket"]] = r["target"]
    # Buckets seen a few times say little, so each count starts from PRIOR events at a ratio of one.
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + PRIOR) / (expected + PRIOR)).astype(np.float32)


def importance_weights(docs: DataFrame, ratios: np.ndarray, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, log_weight) of every document; an empty or null text weighs 0."""
    ratios = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for a, b, buf, offsets in text_chunks(batch.column(1)):
                bucket, owner = gram_buckets(buf, offsets)
                out[a:b] = np.bincount(owner, ratios.value[bucket], minlength=b - a)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], ["doc_id", "log_weight"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        score, "doc_id long, log_weight double")


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0, bins: int = 1 << 14) -> DataFrame:
    """Add ``draw`` (log weight plus Gumbel noise) and ``kept``: true for exactly the k largest draws.

    The k-th largest draw is found by counting draws in value bins, and then
    within the one bin that holds it, so no task sorts all rows.  The noise is
    a hash of seed and id: the same input gives the same sample.  Rows with
    the same id get the same draw; where such a tie straddles the k-th place,
    all of its rows are kept.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(-1))), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = weights.withColumn("draw", F.col("log_weight") - F.log(-F.log(u)))
    total, low, high = drawn.agg(F.count("*"), F.min("draw"), F.max("draw")).first()
    if not total or k <= 0:
        return drawn.withColumn("kept", F.lit(False))
    if k >= total:
        return drawn.withColumn("kept", F.lit(True))
    above = 0  # draws known to lie over the range searched
    while high > low:
        width = (high - low) / bins
        inside = drawn.where(F.col("draw").between(low, high))
        place = F.least(F.floor((F.col("draw") - low) / width), F.lit(bins - 1))
        counts = sorted(inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min("draw").alias("low"),
                                                               F.max("draw").alias("high")).collect(), reverse=True)
        for _, n, bin_low, bin_high in counts:
            if above + n >= k:
                break
            above += n
        low, high = bin_low, bin_high
        if above + n == k:
            break
    return drawn.withColumn("kept", F.col("draw") >= low)


def best_cut(scored: list[tuple[float, int]]) -> float:
    """The log weight that best separates good (1) from bad (0) rows by balanced accuracy."""
    if not scored:
        return float("-inf")
    w, good = np.array([s[0] for s in scored]), np.array([s[1] for s in scored], bool)
    order = np.argsort(w, kind="stable")
    w, good = w[order], good[order]
    bad_below = np.concatenate([[0], np.cumsum(~good)]) / max(1, (~good).sum())
    good_below = np.concatenate([[0], np.cumsum(good)]) / max(1, good.sum())
    edges = np.concatenate([[-np.inf], (w[1:] + w[:-1]) / 2, [np.inf]])
    ties = np.concatenate([[False], w[1:] == w[:-1], [False]])
    return float(edges[np.argmax(np.where(ties, -1, bad_below - good_below))])


def resample_by_importance(docs: DataFrame, labels: DataFrame, seed: int = 0, text: str = "text",
                           doc_id: str = "doc_id", most_labelled: int = MOST_LABELLED) -> DataFrame:
    """(doc_id, log_weight, draw, kept) for every row of ``docs``.

    ``labels`` (doc_id, quality 0/1) marks trusted texts.  At most
    ``most_labelled`` labelled rows, chosen by a hash of the id, are learned
    from: their good texts are the target, and the weight that separates good
    from bad sets k, the number of documents to draw.  Without labels every
    document is kept.  Null or empty texts weigh 0.  Other columns of ``docs``
    are ignored; a row without an id is scored too.
    """
    known = (labels.select(F.col(doc_id).alias("doc_id"), F.col("quality").cast("int").alias("quality"))
             .dropna().dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(most_labelled))
    known = stage(known, "quality-labels")
    ratios = log_ratios(docs, known.where("quality = 1").select(F.col("doc_id").alias(doc_id)), text, doc_id)
    weights = stage(importance_weights(docs, ratios, text, doc_id), "importance-weights")
    sample = weights.join(F.broadcast(known), "doc_id").select("log_weight", "quality").collect()
    cut = best_cut([tuple(r) for r in sample])
    k = weights.where(F.col("log_weight") >= cut).count()
    return gumbel_top_k(weights, k, seed)


def quality_resample(spark: SparkSession, root: str) -> DataFrame:
    """Draw the corpus documents that resemble those labelled good: weight, draw and decision for each."""
    return resample_by_importance(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
