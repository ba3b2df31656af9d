"""Phrases whose words occur together more often than apart, by sampling and a closed border.

A phrase can only be frequent if the phrases inside it are.  A sample of the
texts proposes frequent phrases.  One full pass then counts the proposed ones
exactly, and with them their negative border: every phrase that was not
proposed although all parts of it were.  A phrase of the border that turns out
frequent is a failure of the sample; what it makes possible is counted in a
further pass, until no failure is left.  Then no frequent phrase is missing.

While they are searched for, phrases are hashes, and proposals are a bit table of
fixed size: a chance hit in it costs a needless count and nothing else.  A last
pass counts the phrases found by their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bytetext import PLACES, mix, text_chunks, words
from .staging import release, stage

#: Bytes that end a piece of text; phrases don't cross them.
MARKS = np.zeros(256, bool)
MARKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BREAKS = MARKS.copy()
BREAKS[[0x20, 0x09]] = True

#: Share of the texts that proposes phrases, and how often it must hold one.
SAMPLE, SEEN = 1 / 8, 2
#: log2 of the bits in the table of proposals (8 MB).
TABLE_BITS = 26
#: Phrases that a task gathers before it sums them up.
GATHER = 1 << 22

_LENGTH = np.uint64(7)  # the low bits of a phrase's hash hold its number of words


class PhraseHashes:
    """Hashes of all phrases of some texts: ``keys[n - 1][i]`` is the one of ``n`` words from word ``i`` on."""

    def __init__(self, buf: np.ndarray, offsets: np.ndarray, lang: np.ndarray, longest: int):
        self.words = w = words(buf, offsets, BREAKS)
        marks = np.concatenate([[0], np.cumsum(MARKS[buf], dtype=np.int32)])
        self.text = np.repeat(np.arange(len(lang)), w.counts)
        own = mix(w.hashes + lang[self.text])
        joined = (marks[w.ends[:-1]] == marks[w.starts[1:]]) & (self.text[:-1] == self.text[1:])
        self.keys, self.whole, total = [], [], np.zeros(len(own), np.uint64)
        whole = np.ones(len(own), bool)
        for n in range(1, longest + 1):
            if n > 1:
                total, whole = total[:-1], whole[:-1] & joined[n - 2:]
            total = total + own[n - 1:] * PLACES[n]
            self.keys.append((mix(total) & ~_LENGTH) | np.uint64(n))
            self.whole.append(whole)


def _holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - TABLE_BITS)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def bit_table(keys: DataFrame) -> np.ndarray:
    """The table that ``_holds`` looks up, with a bit for each ``key``; the driver gets each of its bytes once at most."""
    place = F.shiftrightunsigned("key", 64 - TABLE_BITS)
    bit = F.expr("shiftleft(1, cast(_place & 7 as int))")
    filled = keys.select(place.alias("_place")).groupBy(F.shiftright("_place", 3).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    table[filled.column("at").to_numpy()] = filled.column("bits").to_numpy()
    return table


def _summed(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    keys, counts = np.unique(np.concatenate(parts), return_counts=True)
    for a in range(0, len(keys), 1 << 16):
        yield pa.RecordBatch.from_arrays([pa.array(keys[a:a + (1 << 16)].view(np.int64)), pa.array(counts[a:a + (1 << 16)])], ["key", "n"])


def count_hashes(texts: DataFrame, longest: int, table: Broadcast | None = None, before: Broadcast | None = None) -> DataFrame:
    """(key, n): occurrences of phrases of up to ``longest`` words.

    With a ``table``, only single words are counted and phrases whose parts, one
    word shorter, are both in it.  What the table ``before`` already let count is
    left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            lang = batch.column(0).to_numpy().view(np.uint64)
            for a, b, buf, offsets in text_chunks(batch.column(1)):
                found = PhraseHashes(buf, offsets, lang[a:b], longest)
                for n, (keys, use) in enumerate(zip(found.keys, found.whole)):
                    if n and table:
                        in_new = _holds(table.value, found.keys[n - 1])
                        use = use & in_new[:-1] & in_new[1:]
                    if before:
                        in_old = _holds(before.value, found.keys[n - 1]) if n else None
                        use = use & ~(in_old[:-1] & in_old[1:]) if n else np.zeros(len(use), bool)
                    parts.append(keys[use])
                    held += len(parts[-1])
                if held > GATHER:
                    yield from _summed(parts)
                    parts, held = [], 0
        if held:
            yield from _summed(parts)

    return texts.select("lang_key", "text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def count_phrases(texts: DataFrame, longest: int, table: Broadcast) -> DataFrame:
    """(lang, phrase, words, n): occurrences of the phrases in ``table``; the empty phrase counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, names = batch.column(0).to_numpy().view(np.uint64), batch.column(2)
            for a, b, buf, offsets in text_chunks(batch.column(1)):
                found = PhraseHashes(buf, offsets, lang[a:b], longest)
                w, raw, rows = found.words, buf.tobytes(), []
                for i in np.flatnonzero(w.counts):
                    rows.append((a + i, b"", 0, int(w.counts[i])))
                for n, (keys, whole) in enumerate(zip(found.keys, found.whole)):
                    at = np.flatnonzero(whole & _holds(table.value, keys))
                    _, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
                    at = at[first]
                    rows += [(a + t, b" ".join(raw[s:e].lower().split()), n + 1, c) for t, s, e, c in zip(
                        found.text[at].tolist(), w.starts[at].tolist(), w.ends[at + n].tolist(), counts.tolist())]
                if rows:
                    row, phrase, size, n = zip(*rows)
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(row)), pa.array(phrase, pa.binary()).cast(pa.string()),
                                                      pa.array(size, pa.int32()), pa.array(n, pa.int64())], ["lang", "phrase", "words", "n"])

    return (texts.select("lang_key", "text", "lang").mapInArrow(count, "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, text: str = "text", lang: str = "lang",
                     sample: float = SAMPLE, seed: int = 0) -> DataFrame:
    """(lang, phrase, words, n) for every phrase of up to ``longest`` words (6 at most) that occurs ``least`` times or more in a language.

    The empty phrase tells how many words the language has.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    texts = texts.withColumn("lang_key", F.xxhash64("lang"))
    share = docs.sparkSession.sparkContext.broadcast
    shorter = F.col("key").bitwiseAND(F.lit(7)) < longest
    table = bit_table(count_hashes(texts.where(F.rand(seed) < sample), longest - 1).where(F.col("n") >= SEEN))
    found, before = [], None
    while True:
        counts = count_hashes(texts, longest, share(table), None if before is None else share(before))
        found.append(stage(counts.where(F.col("n") >= least), "frequent-hashes"))
        grown = table | bit_table(found[-1].where(shorter))
        if (grown == table).all():  # nothing in the border was frequent
            break
        before, table = table, grown
    known = share(bit_table(reduce(DataFrame.union, found)))
    exact = stage(count_phrases(texts, longest, known).where((F.col("n") >= least) | (F.col("words") == 0)), "frequent-phrases")
    release(*found)
    return exact


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000, text: str = "text", lang: str = "lang",
                 sample: float = SAMPLE, seed: int = 0) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language whose parts seldom occur apart.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into
    words at spaces and tabs, with A-Z in lower case.  A phrase of 2 to
    ``longest`` words with ``a >= least`` occurrences scores
    ``1000000 * a * a / (l * r)``, rounded down, where its two parts occur ``l``
    and ``r`` times; the cut with the lowest score counts, of equal ones the
    first.  A phrase is left out if a longer one around it occurs at least
    ``inside`` percent as often.  Ties in score go to the larger ``a``, then to
    the smaller phrase.  ``n`` is the language's number of words.

    Null texts are empty; a null language is ``und``.  Repeated rows count each
    time.  Other columns are ignored.
    """
    known = frequent_phrases(docs, longest, least, text, lang, sample, seed)
    counts = known.where("words > 0")
    several = counts.where("words > 1").withColumn("parts", F.split("phrase", " "))
    joined = lambda start, size: F.array_join(F.slice("parts", start, size), " ")
    runs = F.explode(F.filter(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: joined(start, size)))), lambda run: run != ""))
    around = several.where("words > 2").select("lang", runs.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = (several.join(around, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * inside)))

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, F.col("words")).alias("rest"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    cuts = cuts.withColumn("above", wide("a") * wide("a") * 1_000_000).withColumn("below", wide("l") * wide("r"))
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("low")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "low.l", "low.r", "low.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = known.where("words = 0").select("lang", F.col("n"))
    return best.join(F.broadcast(sizes), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the corpus."""
    return collocations(read_table(spark, root, "documents"))
