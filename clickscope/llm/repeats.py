"""Remove strings that an earlier document holds too, by refining buckets of suffixes.

Every position of a text starts a suffix.  Suffixes begin in the bucket of
their first GRAM bytes, and a bucket is refined by the buckets that its
members have at later offsets: two suffixes agree on ``length`` bytes when
their buckets agree at offsets 0, GRAM, ..., ``length - GRAM``.  Refined
buckets name longer strings and are used again in the same way.

Only buckets that can still matter are refined.  Of every window of ``length``
bytes one gram is chosen by its hash, so equal windows choose equal grams, and
a gram that a single document holds settles all its windows at once.  So does
a gram whose surroundings are equal wherever it occurs.  What is left, mostly
the ends of repeated passages, is refined position by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bytetext import BYTE_CODES, PLACES, mix, running_sums, span_hashes, text_chunks
from .staging import release, stage

#: Bytes that name an initial bucket.
GRAM = 20
#: Slices in which refined windows are compared one after the other, to hold less on disk at once.
PARTS = 4

_PLACE_BITS = np.uint64(32)


def buckets(sums: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the ``size`` bytes at every position."""
    at = np.arange(max(0, len(sums) - size))
    return span_hashes(sums, at, at + size)


def refine(grams: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Buckets of the ``length`` bytes at ``at``, from the buckets at later offsets."""
    offsets = [*range(0, length - GRAM, GRAM), length - GRAM]
    total = np.zeros(len(at), np.uint64)
    for i, offset in enumerate(offsets):
        total += grams[at + offset] * PLACES[i]
    return mix(total)


def chosen_grams(grams: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grams that windows of ``length`` bytes choose, each with the first and last window that chose it.

    A window chooses its gram with the smallest hash, and the leftmost of equal ones.
    """
    width, n = length - GRAM + 1, len(grams)
    windows = n - width + 1
    if windows <= 0:
        return (np.empty(0, np.int64),) * 3
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
    done = 1
    while done * 2 <= width:
        least = np.minimum(least[:-done], least[done:])
        done *= 2
    if done < width:
        least = np.minimum(least[:windows], least[width - done:width - done + windows])
    start = np.arange(windows)
    end_of_text = np.repeat(offsets[1:], np.diff(offsets))[:windows]
    start = start[start + length <= end_of_text]
    place = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.concatenate([[True], place[1:] != place[:-1]]) if len(place) else np.empty(0, bool)
    heads = np.flatnonzero(new)
    return place[heads], start[heads], start[np.append(heads[1:], len(place)) - 1] if len(heads) else start


def _seeds(length: int, with_places: bool):
    """Rows of chosen grams: gram, document and surroundings, and on request the windows that chose it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a, _, buf, offsets in text_chunks(batch.column(1)):
                sums = running_sums(BYTE_CODES[buf])
                grams = buckets(sums, GRAM)
                place, low, high = chosen_grams(grams, offsets, length)
                text = np.searchsorted(offsets, low, "right") - 1
                around = mix(span_hashes(sums, low, high + length) + (place - low).astype(np.uint64)) >> np.uint64(24)
                columns, names = [grams[place].view(np.int64), ids[a + text], around.view(np.int64)], ["gram", "doc_id", "around"]
                if with_places:
                    columns += [(low - offsets[text]).astype(np.int32), (high - low + 1).astype(np.int32)]
                    names += ["start", "n"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return run


def _windows(length: int):
    """Refined bucket of every window that is still open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, buf, offsets in text_chunks(batch.column(1)):
                grams = buckets(running_sums(BYTE_CODES[buf]), GRAM)
                opened = batch.column(2).slice(a, b - a)
                flat = opened.flatten()
                start, n = flat.field("start").to_numpy().astype(np.int64), flat.field("n").to_numpy().astype(np.int64)
                text = np.repeat(np.arange(b - a), opened.value_lengths().to_numpy())
                at = np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                text = np.repeat(text, n)
                names = refine(grams, at + offsets[text], length).view(np.int64)
                ids = batch.column(0).to_numpy()[a:b][text]
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(ids), pa.array(at.astype(np.int32))], ["name", "doc_id", "start"])

    return run


def _cut(length: int):
    """Take the repeated windows out of each text: what is left, and the removed spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_buffer() or b""
                buf = np.frombuffer(text, np.uint8) if len(text) else np.empty(0, np.uint8)
                edge = np.zeros(len(buf) + 1, np.int32)
                for column, size in ((2, None), (3, 1)):
                    found = batch.column(column)[i].values
                    if found is not None and len(found):
                        start = (found.field("start") if size is None else found).to_numpy().astype(np.int64)
                        n = found.field("n").to_numpy().astype(np.int64) if size is None else 1
                        np.add.at(edge, start, 1)
                        np.add.at(edge, start + n - 1 + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                change = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                spans = [{"start": int(s), "end": int(e)} for s, e in zip(change[::2], change[1::2])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), pa.array([len(buf)], pa.int64()), pa.array([buf[~gone].tobytes()], pa.binary()),
                     pa.array([spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "n_bytes", "kept", "spans"])

    return run


def drop_repeated_strings(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, kept, spans): every text without the strings that an earlier document holds.

    Each byte covered by a string of ``length`` bytes that also starts in a
    document with a smaller id is removed; repeats are looked for in the texts
    as given, never across two documents.  ``kept`` holds the remaining bytes,
    which may begin or end inside a UTF-8 character, and ``spans`` the removed
    runs (start, end).  Null texts are empty.  Rows that share an id are one
    document's parts: they do not repeat each other.  Rows without an id come
    before all others.  Other columns are ignored.  ``length`` is at least GRAM.
    """
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                        F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("text"))
    kind = "gram long, doc_id long, around long"
    shared = stage(texts.mapInArrow(_seeds(length, False), kind).groupBy("gram").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min("around").alias("a"), F.max("around").alias("b"))
        .where("first <> last").select("gram", "first", (F.col("a") != F.col("b")).alias("open")), "shared-grams")
    placed = stage(texts.mapInArrow(_seeds(length, True), f"{kind}, start int, n int").join(shared, "gram")
                   .where("open or doc_id > first"), "shared-places")
    # Where surroundings differ, each kind of surroundings is refined in the first document that has it.
    kinds = placed.where("open").groupBy("gram", "around").agg(F.min("doc_id").alias("holder"))
    sorted_ = (placed.where("open").join(kinds, ["gram", "around"]).select("doc_id", "start", "n", (F.col("doc_id") == F.col("holder")).alias("open"))
               .union(placed.where("not open").select("doc_id", "start", "n", "open")))
    span = F.struct("start", "n")
    found = stage(sorted_.groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("open"), span)).alias("covered"), F.collect_list(F.when(F.col("open"), span)).alias("open")), "repeat-spans")
    release(placed, shared)

    opened = texts.join(found.where(F.size("open") > 0).select("doc_id", "open"), "doc_id").select("doc_id", "text", "open")
    names = stage(opened.mapInArrow(_windows(length), "name long, doc_id long, start int"), "window-names")
    later = None
    for part in range(PARTS):  # equal names are in one part, so the parts need not meet
        own = names.where(F.pmod("name", F.lit(PARTS)) == part)
        first = own.groupBy("name").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first <> last").select("name", "first")
        hit = stage(own.join(first, "name").where("doc_id > first").select("doc_id", "start"), "repeat-windows")
        later = hit if later is None else later.union(hit)
    later = stage(later.groupBy("doc_id").agg(F.collect_list("start").alias("starts")), "repeat-windows")
    release(names)
    marked = texts.join(found.select("doc_id", "covered"), "doc_id", "left").join(later, "doc_id", "left")
    return (marked.select("doc_id", "text", "covered", "starts")
            .mapInArrow(_cut(length), "doc_id long, n_bytes long, kept binary, spans array<struct<start:bigint,end:bigint>>")
            .withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id"))))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Remove 50-byte repeats from all corpus documents: sizes, spans and a digest of what is left."""
    cut = drop_repeated_strings(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
