"""Find benchmark passages in a corpus by SimHash of item-sized windows.

Every window of a document that is as long as a benchmark item gets a 64-bit
fingerprint.  A multi-index over four 16-bit blocks finds all items whose
fingerprint is within the Hamming radius: if two fingerprints differ in at
most RADIUS bits, one of their blocks differs in at most RADIUS // 4.  The
candidates are then compared exactly, as bags of five-word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bytetext import SPACE_OR_MARK, shingles, text_chunks, words

SHINGLE = 5
LEAST = 0.8
#: Fingerprints of bags with a similarity of 0.8 differ in 9.7 bits on average, and in more than 19 of them once in a thousand.
RADIUS = 19
#: Benchmark items compared in one pass over the corpus; a larger benchmark takes more passes.
ITEMS_AT_ONCE = 500

_BLOCKS = 4
_ONES = np.bitwise_count(np.arange(1 << 16, dtype=np.uint16))


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of ``size`` shingles: bit by bit, what most of the run's hashes have."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return _majority(sums, size)


def _majority(sums: np.ndarray, size: int) -> np.ndarray:
    most = (sums[size:] - sums[:-size]) * 2 > size
    return np.packbits(most, axis=1).view(np.uint64).ravel()


class Items:
    """A block of benchmark items: their shingle bags, fingerprints and multi-index."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids, self.bags, prints, sizes = [], [], [], []
        for item_id, text in rows:
            column = pa.array([text], pa.string())
            for _, _, buf, offsets in text_chunks(column, limit=1 << 62):
                w = words(buf, offsets, SPACE_OR_MARK)
                h, _ = shingles(w.hashes, w.first, SHINGLE)
                if len(h):
                    self.ids.append(item_id)
                    self.bags.append(np.unique(h, return_counts=True))
                    prints.append(fingerprints(h, len(h))[0])
                    sizes.append(len(h))
        self.prints, self.sizes = np.array(prints, np.uint64), np.array(sizes, np.int64)
        pairs = np.concatenate([b[0] for b in self.bags]) if self.bags else np.empty(0, np.uint64)
        order = np.argsort(pairs, kind="stable")
        self.known, self.first = np.unique(pairs[order], return_index=True)
        self.first = np.append(self.first, len(pairs))
        self.holders = np.repeat(self.sizes, [len(b[0]) for b in self.bags])[order]  # sizes of the items that hold each known shingle
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True
        self.index = {}

    def near(self, size: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (window, item) pairs of items of this size within the Hamming radius."""
        if size not in self.index:
            own = np.flatnonzero(self.sizes == size)
            tables = []
            for block in range(_BLOCKS):  # for each block value, the items whose block is near it
                part = self.prints[own].view(np.uint16).reshape(-1, _BLOCKS)[:, block]
                value, item = np.nonzero(_ONES[np.arange(1 << 16, dtype=np.uint16)[:, None] ^ part[None, :]] <= RADIUS // _BLOCKS)
                tables.append((np.searchsorted(value, np.arange((1 << 16) + 1)).astype(np.int32), own[item].astype(np.int32)))
            self.index[size] = tables
        pairs = []
        parts = prints.view(np.uint16).reshape(-1, _BLOCKS)
        for block, (first, items) in enumerate(self.index[size]):
            start, count = first[parts[:, block]], np.diff(first)[parts[:, block]]
            window = np.repeat(np.arange(len(prints)), count)
            place = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start, count)
            pairs.append(window * len(self.ids) + items[place])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        return window[close], item[close]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item's and a window's shingle bags."""
        own, count = self.bags[item]
        place = np.minimum(np.searchsorted(own, window), len(own) - 1)
        found = np.bincount(place[own[place] == window], minlength=len(own))
        both = int(np.minimum(found, count).sum())
        return both / (int(count.sum()) + len(window) - both)

    def search(self, h: np.ndarray) -> dict[int, tuple[float, int]]:
        """Items contained in a text's shingles: item to (similarity, first shingle of the best window).

        A window that shares no shingle with any item has similarity 0 with all
        of them, so only stretches around known shingles are fingerprinted, in
        the sizes of the items that hold one.
        """
        hit = np.flatnonzero(self.maybe[h >> np.uint64(44)])
        hit = hit[np.isin(h[hit], self.known)]
        best: dict[int, tuple[float, int]] = {}
        if not len(hit):
            return best
        reach = int(self.sizes.max())
        for stretch in np.split(hit, np.flatnonzero(np.diff(hit) > 2 * reach) + 1):
            low, high = max(0, int(stretch[0]) - reach + 1), min(len(h), int(stretch[-1]) + reach)
            part = h[low:high]
            bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1)
            sums = np.zeros((len(part) + 1, 64), np.int32)
            np.cumsum(bits, axis=0, out=sums[1:])
            place = np.searchsorted(self.known, h[stretch])
            for size in np.unique(np.concatenate([self.holders[self.first[i]:self.first[i + 1]] for i in np.unique(place)])):
                span = min(int(size), len(part))  # a text shorter than the item is one window
                for window, item in zip(*self.near(int(size), _majority(sums, span))):
                    score = self.similarity(int(item), part[window:window + span])
                    if score >= LEAST and score > best.get(int(item), (0.0, 0))[0]:
                        best[int(item)] = (score, low + int(window))
        return best


@lru_cache(maxsize=2)
def _items(rows: tuple[tuple[int, str], ...]) -> Items:
    """Items are prepared once in each Python worker, not in each task."""
    return Items(list(rows))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, item_id, similarity, word): the benchmark items each document contains, and at which word.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  An item is found where a window of its own length has a similarity
    of at least 0.8.  Items of under five words match only texts that are as
    short.  Null and empty texts match nothing; an item that repeats gives a
    match for each of its ids.  Other columns are ignored.
    """
    spark = docs.sparkSession
    kind = "doc_id long, item_id long, similarity double, word long"
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    wanted = (benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("t")).dropna()
              .distinct().orderBy("item", "t").toLocalIterator())

    def one_pass(rows: list[tuple[int, str]]) -> DataFrame:
        sent = spark.sparkContext.broadcast(rows)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = _items(tuple(sent.value))
            for batch in batches:
                out = []
                for a, _, buf, offsets in text_chunks(batch.column(1)) if items.ids else ():
                    w = words(buf, offsets, SPACE_OR_MARK)
                    h, at = shingles(w.hashes, w.first, SHINGLE)
                    known = np.flatnonzero(items.maybe[h >> np.uint64(44)])
                    first = np.searchsorted(at, w.first)
                    for i in np.unique(np.searchsorted(first, known, "right") - 1):
                        for item, (score, word) in items.search(h[first[i]:first[i + 1]]).items():
                            out.append((batch.column(0)[a + int(i)].as_py(), items.ids[item], score, word))
                columns = list(zip(*out)) or [[], [], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                                  pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int64())],
                                                 ["doc_id", "item_id", "similarity", "word"])

        return source.mapInArrow(find, kind)

    found, waiting = None, []
    for row in wanted:
        waiting.append(tuple(row))
        if len(waiting) == ITEMS_AT_ONCE:
            found, waiting = (one_pass(waiting) if found is None else found.union(one_pass(waiting))), []
    if waiting or found is None:
        found = one_pass(waiting) if found is None else found.union(one_pass(waiting))
    return found


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Corpus documents that contain benchmark items, with the items."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
