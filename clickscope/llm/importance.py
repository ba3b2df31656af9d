"""Draw the documents that resemble a target text collection.

Texts are counted as hashed runs of words.  A bucket's gain says how much more
common it is in the target than in the corpus, and a document weighs the mean
gain of its features.  The gains are one array of fixed size, which every task
holds.  Adding noise that depends on the id alone and keeping the highest
scores draws documents without replacement.

The lowest score drawn is found by halving the range of scores and counting the
rows above, then by halving the range of ids among the rows that tie there.  No
task sorts or holds more than its share, whatever the size of the draw.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bytetext import LOWER, text_chunks, words
from .staging import release, stage

#: Bytes that end a word: all of ASCII but letters and digits.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Halvings of a range that one count job decides.
HALVINGS = 4

_LONG_WORD = 32
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1)


def extend_crc(crc: np.ndarray, buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 values continued by one span of ``buf`` each, all spans at once."""
    length = ends - starts
    order = np.argsort(-np.minimum(length, _LONG_WORD), kind="stable")  # spans that still go on stand first
    state, at = ~crc[order], starts[order]
    left = np.searchsorted(-length.clip(max=_LONG_WORD)[order], -np.arange(1, _LONG_WORD + 1), "right")
    for j, n in enumerate(left):
        if not n:
            break
        state[:n] = _CRC[(state[:n] ^ buf[at[:n] + j]) & 255] ^ (state[:n] >> 8)
    out = np.empty_like(crc)
    out[order] = ~state
    for i in np.flatnonzero(length > _LONG_WORD):
        out[i] = zlib.crc32(buf[starts[i] + _LONG_WORD:ends[i]], int(out[i]))
    return out


def feature_buckets(buf: np.ndarray, offsets: np.ndarray, least: int, most: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of ``least`` to ``most`` words, and the number of words of each text."""
    w, lower = words(buf, offsets, BREAKS), LOWER[buf]
    text = np.repeat(np.arange(len(offsets) - 1), w.counts)
    crc, found = np.zeros(len(w.starts), np.uint32), []
    for n in range(1, most + 1):
        if n > 1:  # a run of n words starts where one of n - 1 does, unless the text ends there
            crc = crc[:len(w.starts) - n + 1]
            crc = ~(_CRC[(~crc ^ np.uint32(0x20)) & 255] ^ (~crc >> 8))
        crc = extend_crc(crc, lower, w.starts[n - 1:], w.ends[n - 1:])
        if n >= least:
            whole = text[:len(crc)] == text[n - 1:]
            found.append((crc[whole] % np.uint32(buckets), text[:len(crc)][whole]))
    return np.concatenate([f[0] for f in found]).astype(np.int64), np.concatenate([f[1] for f in found]), w.counts


def bucket_counts(docs: DataFrame, text: str = "text", least: int = 1, most: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How often features of all texts fall into each bucket; every task sends one row for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, buf, offsets in text_chunks(batch.column(0)):
                total += np.bincount(feature_buckets(buf, offsets, least, most, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    total = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one event added to each."""
    total, wanted = (float(counts.sum() + len(counts)) for counts in (corpus, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * total / ((s + 1.0) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text", doc_id: str = "doc_id", least: int = 1, most: int = 1) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row; the weight is the mean gain of its features, rounded down."""
    gains = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((3, batch.num_rows), np.int64)
            for a, b, buf, offsets in text_chunks(batch.column(1)):
                bucket, owner, out[0, a:b] = feature_buckets(buf, offsets, least, most, len(gains.value))
                out[1, a:b] = np.bincount(owner, minlength=b - a)
                np.add.at(out[2, a:b], owner, gains.value[bucket])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out[0]), pa.array(out[1]), pa.array(out[2] // np.maximum(out[1], 1))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long")


def highest_cut(rows: DataFrame, value: str, k: int) -> int | None:
    """The largest number that at least ``k`` rows reach in the whole-number column ``value``; None if there is none.

    Each job counts the rows above evenly spaced numbers of the range that is
    left, which halves it ``HALVINGS`` times.
    """
    low, high, n = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    if n < max(k, 1):
        return None
    while low < high:  # at least k rows reach low, fewer reach high + 1
        parts = min(1 << HALVINGS, high - low + 1)
        cuts = [low + (high + 1 - low) * i // parts for i in range(1, parts)]
        counts = rows.agg(*[F.count_if(F.col(value) >= F.lit(c)) for c in cuts]).first()
        reached = sum(c >= k for c in counts)
        low, high = [low, *cuts][reached], [*cuts, high + 1][reached] - 1
    return low


def rank_rows(rows: DataFrame, *order) -> DataFrame:
    """Add ``rank`` (1, 2, 3, ...) in the given order; every task numbers one range of the rows."""
    place = F.monotonically_increasing_id()
    placed = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), "ranges")
    part = F.shiftright("_place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())  # one row for each task
    before, starts = 0, []
    for p, n in sizes:
        starts.append((p, before))
        before += n
    starts = rows.sparkSession.createDataFrame(starts, "_part long, _before long")
    inside = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(starts), part == F.col("_part"))
            .withColumn("rank", F.col("_before") + inside + 1).drop("_place", "_part", "_before"))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, least: int = 1, most: int = 1,
                     buckets: int = 10_000, seed: int = 2024, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``; the rank is null where a row is not drawn.

    Of the documents with at least ``min_words`` words, the ``percent`` percent
    (rounded down) with the highest scores are drawn; of equal scores the
    smaller id.  Features are runs of ``least`` to ``most`` words of ``text``,
    with A-Z in lower case.  A null or empty text, or one that is too short,
    weighs what its features give, 0 without any.  Rows without an id have no
    score and are never drawn.  Rows that repeat an id have their own weight
    each; where equal rows straddle the end of the draw, all of them are drawn.
    An empty target gives all buckets nearly the same gain.  Other columns are
    ignored.
    """
    gains = bucket_gains(*(bucket_counts(side, text, least, most, buckets) for side in (docs, target)))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    scored = stage(weigh(docs, gains, text, doc_id, least, most).withColumn("score", F.col("weight") + noise), "importance-scores")
    able = scored.where((F.col("n_words") >= min_words) & F.col("score").isNotNull())
    k = able.count() * percent // 100
    drawn = F.lit(False)
    if k > 0:
        cut = highest_cut(able, "score", k)
        ties = able.where(F.col("score") == cut).withColumn("early", F.bitwise_not("doc_id"))  # the smaller the id, the larger
        last = highest_cut(ties, "early", k - able.where(F.col("score") > cut).count())
        drawn = (F.col("n_words") >= min_words) & ((F.col("score") > cut) | ((F.col("score") == cut) & (F.bitwise_not("doc_id") >= F.lit(last))))
        drawn = F.coalesce(drawn, F.lit(False))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = rank_rows(scored.where(drawn).select(columns), F.desc("score"), F.asc("doc_id"))
    return ranked.select(*columns, "rank").union(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the corpus documents, preferring those whose words resemble the benchmark's."""
    return draw_like_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
