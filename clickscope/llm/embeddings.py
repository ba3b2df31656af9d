"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length one, turned to their principal axes and sorted
by grid cell, so near vectors stand near each other in the sequence.  The join
compares intervals of the sequence, starting from the whole: pairs whose
bounding boxes are farther apart than epsilon are dropped, the others are
split further, down to blocks that are compared by matrix product.  The near
pairs of blocks are compared in rounds that each move a bounded part of them,
so the disk that a join needs grows with the vectors, not with the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import components
from .staging import release, stage

#: Vectors in a block, and intervals that one interval of the next level spans.
BLOCK, FAN = 2048, 8
#: Groups of blocks at least, and blocks in a group at most: a task compares two groups.
GROUPS, GROUP_BLOCKS = 24, 64
#: Blocks that a round may move even if that is more than each block twice.
ROUND_BLOCKS = 512
#: Principal dimensions that the grid and the bounding boxes use.
GRID_DIMS = 12


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists all have the same length."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    scale = np.abs(rows).max(axis=1, keepdims=True)  # very large or small components don't over- or underflow
    rows = rows / scale
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Orthonormal axes of the unit vectors, by falling variance; each task sends one ``dims`` x ``dims`` table of sums."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if batch.num_rows:
                rows = _unit(_matrix(batch.column(0)))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims * dims)), pa.array(total.ravel())], ["i", "s"])

    sums = vectors.select("v").mapInArrow(moments, "i long, s double").groupBy("i").agg(F.sum("s")).collect()
    table = np.zeros(dims * dims)
    for i, s in sums:
        table[i] = s
    _, axes = np.linalg.eigh(table.reshape(dims, dims))
    return axes[:, ::-1]


def _blocks(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """The sorted sequence as blocks: block, low and high corner, and the ids, weights and vectors (as given) as bytes."""
    grid = min(GRID_DIMS, axes.shape[0])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _unit(_matrix(batch.column(2))) @ axes[:, :grid]
                cells = np.floor(near / epsilon).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(list(cells), pa.list_(pa.int32())), batch.column(2)], ["id", "weight", "cell", "v"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, n, waiting = TaskContext.get().partitionId(), 0, []

        def block(rows: pa.Table) -> pa.RecordBatch:
            v = rows.column("v").combine_chunks()
            near = _unit(_matrix(v)) @ axes[:, :grid]
            values = [(part << 32) + n, near.min(axis=0), near.max(axis=0), rows.column("id").to_numpy().tobytes(),
                      rows.column("weight").to_numpy().tobytes(), v.flatten().to_numpy(zero_copy_only=False).tobytes()]
            kinds = [pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(values, kinds)],
                                              ["block", "low", "high", "ids", "weights", "v"])

        for batch in batches:
            waiting.append(batch)
            table = pa.Table.from_batches(waiting)
            while table.num_rows >= BLOCK:
                yield block(table.slice(0, BLOCK))
                n, table = n + 1, table.slice(BLOCK)
            waiting = table.to_batches()
        if sum(b.num_rows for b in waiting):
            yield block(pa.Table.from_batches(waiting))

    kept = vectors.schema["v"].dataType.simpleString()
    placed = vectors.select("id", "weight", "v").mapInArrow(locate, f"id long, weight long, cell array<int>, v {kept}")
    parts = max(1, min(vectors.count() // BLOCK, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    ordered = placed.repartitionByRange(parts, "cell", "id").sortWithinPartitions("cell", "id")
    kind = "block long, low array<double>, high array<double>, ids binary, weights binary, v binary"
    return stage(ordered.mapInArrow(pack, kind), "grid-blocks")


def near_intervals(boxes: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (a, b, block_a, block_b) of blocks whose boxes are at most epsilon apart; a and b are their places, a <= b.

    The search starts from the whole sequence.  Level by level, a pair of
    intervals is replaced by the pairs of their parts that are still near; a
    pair that is provably distant is never split.
    """
    dims = range(len((boxes.select("low").first() or [[]])[0]))
    place = F.row_number().over(Window.orderBy("block")) - 1  # one row for each block, not for each vector
    levels = [stage(boxes.select("block", "low", "high", place.cast("long").alias("at")), "grid-level")]
    width = levels[0].count()
    while width > 1:
        above = levels[-1].groupBy(F.floor(F.col("at") / FAN).alias("at")).agg(
            F.array(*[F.min(F.col("low")[i]) for i in dims]).alias("low"),
            F.array(*[F.max(F.col("high")[i]) for i in dims]).alias("high"))
        levels.append(stage(above, "grid-level"))
        width = -(-width // FAN)
    pairs = levels[-1].select(F.col("at").alias("a"), F.col("at").alias("b"))
    for level in reversed(levels[:-1]):
        def parts(side: str) -> DataFrame:
            return level.select(F.floor(F.col("at") / FAN).alias(side), F.col("at").alias(f"{side}_at"),
                                F.col("low").alias(f"{side}_low"), F.col("high").alias(f"{side}_high"))

        gap = F.zip_with(F.zip_with("a_low", "b_high", lambda x, y: x - y), F.zip_with("b_low", "a_high", lambda x, y: x - y),
                         lambda x, y: F.greatest(x, y, F.lit(0.0)))
        apart = F.aggregate(gap, F.lit(0.0), lambda total, g: total + g * g)
        pairs = stage(pairs.join(parts("a"), "a").join(parts("b"), "b")
                      .where(F.col("a_at") <= F.col("b_at")).where(apart <= epsilon**2 * (1 + 1e-9))
                      .select(F.col("a_at").alias("a"), F.col("b_at").alias("b")), "grid-pairs")
    names = levels[0].select("at", "block")
    return (pairs.join(names.select(F.col("at").alias("a"), F.col("block").alias("block_a")), "a")
            .join(names.select(F.col("at").alias("b"), F.col("block").alias("block_b")), "b").select("a", "b", "block_a", "block_b"))


def _linked(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` have a cosine of at least ``least``, decided in double precision."""
    cos = x.astype(np.float32) @ y.astype(np.float32).T
    near = cos >= least + 1e-5
    i, j = np.nonzero((cos > least - 1e-5) & ~near)  # too close to call in single precision
    for k in range(0, len(i), 1 << 16):
        a, b = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
        near[a, b] = np.einsum("ij,ij->i", x[a], y[b]) >= least
    return near


def _groups(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers of the rows and of the columns of a link table; -1 where nothing is linked."""
    row, col = np.full(near.shape[0], -1), np.full(near.shape[1], -1)
    for i in np.flatnonzero(near.any(axis=1)):
        if row[i] < 0:
            front = np.array([i])
            row[i] = i
            while len(front):
                reached = np.flatnonzero(near[front].any(axis=0) & (col < 0))
                col[reached] = i
                front = np.flatnonzero(near[:, reached].any(axis=1) & (row < 0)) if len(reached) else reached
                row[front] = i
    return row, col


def _compare(least: float, kind: type):
    """For two groups of blocks: the links each vector gets from a pair of blocks, and one other vector it is connected to."""

    def run(table: pa.Table) -> pa.Table:
        blocks, found = {}, []
        for r in table.to_batches():
            for block, ids, weights, v in zip(*(r.column(c).to_pylist() for c in ("block", "ids", "weights", "v"))):
                ids = np.frombuffer(ids, np.int64)
                blocks[block] = ids, np.frombuffer(weights, np.int64).astype(np.float64), np.frombuffer(v, kind).reshape(len(ids), -1)
        for a, partners in zip(table.column("block").to_pylist(), table.column("partners").to_pylist()):
            ids_a, weight_a, v_a = blocks[a]
            unit = _unit(v_a.astype(np.float64)) if partners else None
            for b in partners:
                ids_b, weight_b, v_b = blocks[b]
                near = _linked(unit, _unit(v_b.astype(np.float64)), least)
                if a == b:
                    np.fill_diagonal(near, False)
                row, col = _groups(near)
                to_a, to_b = near @ weight_b, weight_a @ near * (a != b)  # within a block each link stands twice
                for ids, group, links in ((ids_a, row, to_a), (ids_b, col, to_b)):
                    hit = np.flatnonzero(group >= 0)
                    found.append(pa.table({"id": ids[hit], "other": ids_a[group[hit]], "links": links[hit].astype(np.int64)}))
        return pa.concat_tables(found)

    return run


def _links(blocks: DataFrame, pairs: DataFrame, least: float, kind: type) -> list[DataFrame]:
    """What ``_compare`` finds for all ``pairs``, as one written table for each round.

    Places are dealt into groups, and a pair belongs to the two groups of its
    blocks.  Groups that lie equally far apart on a circle are compared in the
    same round, so every block is moved at most twice for each distance.
    """
    count = blocks.count()
    size = min(GROUP_BLOCKS, -(-count // GROUPS)) or 1
    groups = -(-count // size) or 1
    a, b = (F.floor(F.col(c) / size) for c in ("a", "b"))
    distances = max(1, min(groups // 2 + 1, ROUND_BLOCKS // (2 * count or 1)))  # in a round
    tiles = pairs.select("block_a", "block_b", (a * groups + b).alias("tile"), F.floor(F.least(b - a, groups - b + a) / distances).alias("round"))
    found = []
    for r in range(groups // 2 // distances + 1):
        now = tiles.where(F.col("round") == r)
        sides = now.select("tile", F.col("block_a").alias("block"), F.col("block_b").alias("partner")).union(
            now.select("tile", "block_b", F.lit(None).cast("long")))
        wanted = sides.groupBy("tile", "block").agg(F.collect_list("partner").alias("partners"))  # a few rows for each block, not for each vector
        moved = blocks.select("block", "ids", "weights", "v").join(F.broadcast(wanted), "block").repartition(2 * groups * distances, "tile")
        found.append(stage(moved.groupBy("tile").applyInArrow(_compare(least, kind), "id long, other long, links long"), "vector-links"))
    return found


def _near_of_one_length(rows: DataFrame, dims: int, least: float) -> DataFrame:
    """The result of ``near_vectors`` for usable vectors of ``dims`` components."""
    key = ["hash", "hash_back"]  # 128 bits stand for a vector where only equality counts
    rows = rows.withColumns({"hash": F.xxhash64("v"), "hash_back": F.xxhash64(F.reverse("v"))})
    copies = stage(rows.groupBy(*key, "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")), "vectors")
    epsilon = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9
    blocks = _blocks(copies, principal_axes(copies, dims), epsilon)
    names = stage(copies.drop("v"), "vector-names")
    release(copies)
    pairs = stage(near_intervals(blocks.select("block", "low", "high"), epsilon), "near-blocks")
    kind = np.float32 if rows.schema["v"].dataType.simpleString() == "array<float>" else np.float64
    found = reduce(DataFrame.union, _links(blocks, pairs, least, kind))
    release(blocks, pairs)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found, "id", "other").withColumnsRenamed({"node": "id"})
    merged = names.join(counts, "id", "left").join(groups, "id", "left").select(
        *key, (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.select("vec_id", *key).join(merged, key).select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def near_vectors(vectors: DataFrame, least: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row: who has a cosine of at least ``least`` with whom.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id reachable by links, and ``kept`` marks that vector.  Only
    vectors of the same length can be linked; each length is joined by itself.
    Vectors that are null, zero, or hold null or non-finite components link with
    nothing, and neither do rows without an id.  Equal vectors are compared
    once.  Rows that repeat an id count as separate vectors of one component.
    """
    single = vectors.select(embedding).dtypes[0][1] == "array<float>"  # kept as they are, they take half the room
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), (F.col(embedding) if single else F.col(embedding).cast("array<double>")).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.withColumn("v", F.when(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0), F.col("v")))
    alone = rows.where("v is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    lengths = sorted(r[0] for r in rows.where("v is not null").select(F.size("v")).distinct().collect())
    return reduce(DataFrame.union, [_near_of_one_length(rows.where(F.size("v") == n), n, least) for n in lengths], alone)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups among all embedding vectors."""
    return near_vectors(read_table(spark, root, "embeddings"))
