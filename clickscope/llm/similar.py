"""Exact Jaccard join of documents as sets of word shingles, in the metric space of sets.

The first pivot is the empty set: a set's distance from it is its size, which
divides the space into rings.  A set so near a ring's border that a linked set
may lie beyond it is copied into the next ring (the triangle inequality).
Inside a ring the hash range is cut into a few more parts than two linked sets
can differ in shingles, so linked sets agree on several whole parts.  Sets that
agree on a part form a region.  Since one common part is enough to meet, each
set stays out of its most crowded regions, as many as linked sets have to spare.
Passages that very many documents share therefore bring few of them together.

Each region is then joined in turn.  Its most central set is the pivot, and all
others are compared with it.  Where a region still holds sets of different
groups, each set is described by how it differs from the pivot.  Two sets that
are both far from the pivot and near each other must differ from it in the same
shingles, so only sets that share such differences, and enough of them, are
compared.  A region of thousands of near copies therefore costs about one
comparison for each, not one for each pair, and no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bytetext import PLACES, mix, shingles, text_chunks, words
from .components import components
from .staging import release, settings, stage

#: Smallest set size of each ring: the rings widen by half.
RINGS = [1, 2, 3]
while RINGS[-1] < 1 << 40:
    RINGS.append(RINGS[-1] + max(1, RINGS[-1] // 2))
_RINGS = np.array(RINGS)
#: Shares of the region keys that are matched one after the other.
SLICES = 4
#: Equal parts of the hash range whose shingles are counted to rule out pairs before whole sets are compared.
OUTLINE = 128


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text of a column."""
    for _, _, buf, offsets in text_chunks(column):
        w = words(buf, offsets)
        h, at = shingles(w.hashes, w.first, k)
        first = np.searchsorted(at, w.first)
        for a, b in zip(first[:-1], first[1:]):
            own = np.sort(h[a:b])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def set_key(own: np.ndarray) -> int:
    """Identity of a shingle set: equal sets have equal keys."""
    return int(mix(np.array([own.sum(dtype=np.uint64)]) + PLACES[:1] * np.uint64(len(own))).view(np.int64)[0])


def region_keys(own: np.ndarray, num: int, den: int) -> tuple[np.ndarray, list[int]]:
    """Keys of the regions that a set belongs to, and how many of each kind it can spare.

    Any two sets with ``den * both >= num * either`` share a key.  They differ in
    at most ``spread`` shingles, so of ``parts`` parts at least ``parts - spread``
    are equal.  A set with that many empty parts might agree on nothing else;
    such sets also meet by their smallest shingles, where linked sets must
    share one (prefix filtering).  The low bits of a key tell its kind: 0 and 1
    for parts in rings of even and odd number, 2 for smallest shingles.
    """
    n, keys, spare = len(own), [], [0, 0, 0]
    kind = lambda hashes, i: (hashes & ~np.uint64(3)) | np.uint64(i)
    ring = int(np.searchsorted(_RINGS, n, "right")) - 1
    for c in (ring, ring + 1):
        if c > ring and n * den < num * RINGS[c]:
            break
        spread = 2 * (RINGS[c + 1] - 1) * (den - num) // (den + num)
        parts = spread + spread // 4 + 2
        # The hash range is cut into equal parts, so each part is a run of the sorted set.
        place = ((own >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        heads = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        sums = np.add.reduceat(own * PLACES[2], heads)
        keys.append(kind(mix(sums + (place[heads] + np.uint64(1)) * PLACES[3] + PLACES[4:5] * np.uint64(c + 1)), c % 2))
        # At most `spread` of the filled parts differ, so linked sets agree on all others.
        spare[c % 2] = max(0, len(heads) - spread - 1)
        if len(heads) <= spread:
            keys.append(kind(mix(own[:n - -(-n * num // den) + 1] + PLACES[5]), 2))
    return np.concatenate(keys), spare


def _map_sets(k: int, num: int, den: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, size, key, regions, spare, done = batch.column(0), [], [], [], [], 0
            held = 0
            for own in shingle_sets(batch.column(1), k):
                size.append(len(own))
                key.append(set_key(own) if len(own) else 0)
                own_regions, own_spare = region_keys(own, num, den) if len(own) else (own, [0, 0, 0])
                regions.append(own_regions.view(np.int64))
                spare.append(own_spare)
                held += len(regions[-1])
                if held > 1 << 20 or done + len(size) == len(ids):
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(done, len(size)), pa.array(size, pa.int64()), pa.array(key, pa.int64()),
                         pa.array(regions, pa.list_(pa.int64())), pa.array(spare, pa.list_(pa.int32()))], ["doc_id", "n", "point", "regions", "spare"])
                    done, held = done + len(size), 0
                    size, key, regions, spare = [], [], [], []
    return run


def _full_sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, own in enumerate(shingle_sets(batch.column(1), k)):
                outline = np.bincount((own >> np.uint64(32)) * np.uint64(OUTLINE) >> np.uint64(32), minlength=OUTLINE).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array([own.tobytes()], pa.binary()),
                                                  pa.array([outline.tobytes()], pa.binary())], ["point", "shingles", "outline"])
    return run


def _maybe_linked(num: int, den: int):
    """Keep the pairs whose outlines allow a link.

    Two sets differ in at least as many shingles as the counts of their outlines
    differ, so no linked pair is lost.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(c.to_pylist()), np.int32).reshape(-1, OUTLINE).astype(np.int64)
                    for c in (batch.column("x"), batch.column("y")))
            near = np.abs(x - y).sum(1) * (den + num) <= (x.sum(1) + y.sum(1)) * (den - num)
            yield batch.select(["a", "b"]).filter(pa.array(near))
    return run


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        both, either = [], []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            if len(x) > len(y):
                x, y = y, x
            place = np.minimum(np.searchsorted(y, x), len(y) - 1)
            both.append(int((y[place] == x).sum()))
            either.append(len(x) + len(y) - both[-1])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(both, pa.int64()), pa.array(either, pa.int64())],
                                         ["a", "b", "both", "either"])


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle that only one of a set and its pivot holds, with the number of them and the set's size."""
    for batch in batches:
        for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            apart = np.setxor1d(x, y, assume_unique=True).view(np.int64)
            every = lambda value: pa.array(np.full(len(apart), value, np.int64))
            yield pa.RecordBatch.from_arrays([every(batch.column("b")[i].as_py()), every(batch.column("a")[i].as_py()), every(len(x)), every(len(apart)), pa.array(apart)],
                                             ["pivot", "point", "n", "apart", "shingle"])


def _shared_regions(points: DataFrame) -> DataFrame:
    """(point, region, shared) for the regions that hold different sets; ``shared`` counts all such regions of a point.

    Regions are matched in slices of their keys, so that only one slice is on its
    way between executors at a time.  A set then leaves its most crowded regions,
    as many as it can spare: of the regions that two linked sets have in common,
    neither leaves the least crowded one.  Close copies agree on many parts,
    which gives many regions with the same members; one of them is kept.
    """
    members = points.where("n > 0").select("point", F.explode("regions").alias("region"))
    slices = []
    for i in range(SLICES):
        part = members.where(F.pmod(F.shiftright("region", 2), F.lit(SLICES)) == i)
        # A region needs two different sets; copies of one set are one point.
        several = (part.groupBy("region").agg(F.min("point").alias("least"), F.max("point").alias("most"), F.count("*").alias("crowd"))
                   .where("least <> most").select("region", "crowd"))
        slices.append(stage(part.join(several, "region").distinct(), "regions"))
    kind = F.col("region").bitwiseAND(F.lit(3))
    most_crowded = Window.partitionBy("point", kind).orderBy(F.desc("crowd"), "region")
    spare = points.groupBy("point").agg(F.first("spare").alias("spare"))
    matched = reduce(DataFrame.union, slices).withColumn("nth", F.row_number().over(most_crowded))
    regions = stage(matched.join(spare, "point").where(F.col("nth") > F.get("spare", kind.cast("int"))).select("point", "region"), "regions")
    release(*slices)
    distinct = (regions.groupBy("region").agg(F.bit_xor("point").alias("who"), F.count("*").alias("many"))
                .where("many > 1").groupBy("who", "many").agg(F.min("region").alias("region"), F.count("*").alias("times")))
    kept = stage(regions.join(distinct.select("region", "times"), "region").select("region", "point", "times"), "regions")
    shared = kept.groupBy("point").agg(F.sum("times").alias("shared"))
    named = stage(kept.drop("times").join(shared, "point"), "regions")
    release(regions, kept)
    return named


def _with_both(sets: DataFrame, pairs: DataFrame, what: str) -> DataFrame:
    """Pairs (a, b) of points with a column of both sets, as x and y."""
    side = lambda c, s: sets.select(F.col("point").alias(c), F.col(what).alias(s))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y")


def _linked(sets: DataFrame, pairs: DataFrame, num: int, den: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) of points whose shingle sets are linked."""
    near = stage(_with_both(sets, pairs, "outline").mapInArrow(_maybe_linked(num, den), "a long, b long"), "near-sets")
    with settings(sets.sparkSession, spark__sql__execution__arrow__maxRecordsPerBatch="1000"):
        shared = _with_both(sets, near, "shingles").mapInArrow(_overlaps, "a long, b long, both long, either long")
        links = stage(shared.where(F.col("both") * den >= F.col("either") * num).select("a", "b"), "set-links")
    release(near)
    return links


def _open(regions: DataFrame, groups: DataFrame) -> DataFrame:
    """The regions that still hold sets of several groups, with each set's group."""
    groups = groups.select(F.col("node").alias("point"), "component")
    named = stage(regions.join(groups, "point", "left").select("region", "point", F.coalesce("component", "point").alias("group")), "region-groups")
    several = named.groupBy("region").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g <> h").select("region")
    still = stage(named.join(several, "region"), "open-regions")
    release(named)
    return still


def _pivots(regions: DataFrame) -> DataFrame:
    """(region, pivot): the set that shares most regions with others, which is the most central one of a family of copies."""
    return (regions.groupBy("region").agg(F.max(F.struct("shared", "point")).alias("best"))
            .select("region", F.col("best.point").alias("pivot")))


def _to_pivots(regions: DataFrame, pivots: DataFrame) -> DataFrame:
    """Pairs of each region's pivot with the region's other sets."""
    return (regions.join(pivots, "region").where("point <> pivot")
            .select(F.least("pivot", "point").alias("a"), F.greatest("pivot", "point").alias("b")).distinct())


def _remaining(members: DataFrame, pivots: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs of sets that share a pivot, are in different groups and may still be linked.

    Sets that differ from the pivot in ``p`` and ``q`` shingles, ``c`` of them the
    same, differ from each other in ``p + q - 2c``.  If they could be linked with
    ``c = 0``, both would be linked with the pivot and be in its group.  All other
    linked pairs share differences.  Each set's differences are put in order, the
    rarest first: a pair's first common one then tells how many more can follow.
    Sets of the pivot's own group are compared with outsiders only.
    """
    named = members.join(pivots, "region").select("pivot", "point", "group").distinct()
    home = named.where("point = pivot").select("pivot", F.col("group").alias("home"))
    named = stage(named.where("point <> pivot").join(home, "pivot").select("pivot", "point", "group", (F.col("group") == F.col("home")).alias("inside")), "pivot-groups")
    with settings(sets.sparkSession, spark__sql__execution__arrow__maxRecordsPerBatch="1000"):
        apart = stage(_with_both(sets, named.select(F.col("point").alias("a"), F.col("pivot").alias("b")), "shingles")
                      .mapInArrow(_differences, "pivot long, point long, n long, apart long, shingle long"), "set-differences")
    # A difference that no other set has can't be a common one, but it comes before all that can.
    held = apart.groupBy("pivot", "shingle").agg(F.count("*").alias("held")).where("held > 1")
    own = Window.partitionBy("pivot", "point")
    place = F.col("apart") - F.count("*").over(own) + F.row_number().over(own.orderBy("held", "shingle"))
    ordered = (apart.join(held, ["pivot", "shingle"]).withColumn("place", place)
               .where((F.col("place") - 1) * num <= F.col("n") * (den - num))  # linked sets meet within so many places
               .withColumn("after", F.col("apart") - F.col("place")).drop("held", "place"))
    ordered = stage(ordered.join(named, ["pivot", "point"]), "ordered-differences")
    release(apart)
    other = ordered.select("pivot", "shingle", *[F.col(c).alias(f"o_{c}") for c in ("point", "group", "inside", "n", "apart", "after")])
    most_common = F.least("after", "o_after") + 1
    both = F.col("n") + F.col("o_n")
    pairs = (ordered.where("not inside").join(other, ["pivot", "shingle"])
             .where((F.col("group") != F.col("o_group")) & (F.col("o_inside") | (F.col("point") < F.col("o_point")))
                    & (F.least("n", "o_n") * den >= F.greatest("n", "o_n") * num)
                    & ((F.col("apart") + F.col("o_apart") - 2 * most_common) * (den + num) <= both * (den - num)))
             .select(F.least("point", "o_point").alias("a"), F.greatest("point", "o_point").alias("b")).distinct())
    found = stage(pairs, "set-pairs")
    release(named, ordered)
    return found


def linked_groups(docs: DataFrame, k: int = 5, num: int = 80, den: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents link when ``den * |A and B| >= num * |A or B|`` for their sets
    of ``k``-word shingles; a shorter text is one shingle.  The component is
    the smallest id reachable by links.  Null texts and texts without words
    have no shingles and link with nothing.  Rows without an id are left out;
    rows that repeat an id and text give one row each.  Other columns are
    ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    wide = stage(texts.mapInArrow(_map_sets(k, num, den), "doc_id long, n long, point long, regions array<long>, spare array<int>"), "set-regions")
    points = stage(wide.select("doc_id", "n", "point"), "set-points")
    regions = _shared_regions(wide)
    release(wide)
    holders = (points.groupBy("point").agg(F.min("doc_id").alias("doc_id"))
               .join(regions.select("point").distinct(), "point", "left_semi"))
    sets = stage(texts.join(holders, "doc_id").select("point", "text").mapInArrow(_full_sets(k), "point long, shingles binary, outline binary"), "shingle-sets")

    pivots = stage(_pivots(regions), "region-pivots")
    links = _linked(sets, _to_pivots(regions, pivots), num, den)
    still_open = _open(regions, components(links))
    rest = _remaining(still_open, pivots, sets, num, den)
    release(regions, pivots, still_open)
    more = _linked(sets, rest, num, den)
    groups = components(links.union(more))
    release(sets, rest, links, more)

    named = points.select("doc_id", "n", "point").join(groups.withColumnsRenamed({"node": "point"}), "point", "left").withColumn(
        "group", F.when(F.col("n") > 0, F.coalesce("component", "point")))
    smallest = named.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("first"))
    return named.join(smallest, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of corpus documents that share at least 85% of their four-word shingles."""
    return linked_groups(read_table(spark, root, "documents"), k=4, num=85, den=100)
