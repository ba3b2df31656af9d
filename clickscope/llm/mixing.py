"""Mix sources to target weights by splitting exact block quotas among output shards.

Documents are grouped into blocks by a hash.  Each source's target is met by
whole passes over the source plus a random choice of its blocks.  A splitting
tree over the shards then divides every source's block count: each node draws
how many blocks of each source its left half gets from the multivariate
hypergeometric distribution, so each shard is a fair random share of the mix
and the quotas add up exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import free_name, stage

#: Words are runs of characters other than these white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words each source gives to a mix of ``share`` times all words.

    Sources take the ``weights`` in turn, by code point with null last.  No
    source gives more than ``most`` times its own size; what it can't give is
    shared among the others by weight until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] >= most * sizes[s]}
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        out |= {s: most * float(sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def split_quotas(counts: Sequence[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """Divide ``counts[i]`` blocks of each source among ``shards``: a (shards, sources) table that adds up exactly."""
    counts = np.asarray(counts, np.int64)
    if shards == 1:
        return counts[None, :]
    left_shards = shards // 2
    wanted = int(counts.sum()) * left_shards // shards
    left, rest = np.zeros_like(counts), int(counts.sum())
    for i, n in enumerate(counts):  # each source in turn, given what is still to be drawn
        rest -= int(n)
        left[i] = rng.hypergeometric(n, rest, wanted) if wanted else 0
        wanted -= int(left[i])
    return np.concatenate([split_quotas(left, left_shards, rng), split_quotas(counts - left, shards - left_shards, rng)])


def _row_hash(doc_id: str, text: str, seed: int) -> Column:
    """Tells rows apart by id and text."""
    return F.xxhash64(F.lit(seed), F.coalesce(F.col(doc_id).cast("string"), F.lit("")), F.crc32(F.coalesce(F.col(text), F.lit(""))))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
             shards: int = 16, block_docs: int = 64, seed: int = 0, source: str = "source", text: str = "text",
             doc_id: str = "doc_id") -> DataFrame:
    """How often, and to which shards, each document goes: one row per document.

    Columns: doc_id, h (a hash of id and text), source, size (words),
    source_size, target (the source's), copies, and ``places``, an array of
    (shard, position) with one item per copy.  The rows depend on the ids, the texts and the seed only.

    Sources are few (one weight each), so their totals are planned on the
    driver.  A document without words, or of an unknown id, has copies like
    any other.  Rows that share an id are separate documents.
    """
    spark = docs.sparkSession
    sized = stage(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                              F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                              _row_hash(doc_id, text, seed).alias("h")), "mix-sizes")
    totals = [tuple(r) for r in sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()]
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    goal = targets({s: n for s, n, _ in totals}, weights, share, most)
    # Whole passes, and the words that the last, partial pass has to give.
    plan = [(i, s, n, float(goal[s]), int(goal[s] // n) if n else 0, goal[s] % n if n else 0.0, max(1, -(-c // block_docs)))
            for i, (s, n, c) in enumerate(totals)]
    schema = "sid int, source string, source_size long, target double, passes int, rest double, blocks long"
    sources = F.broadcast(spark.createDataFrame(plan, schema))
    rows = (sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
            .withColumn("block", F.pmod("h", "blocks")))

    # The partial pass draws blocks in permuted order; the block that holds the boundary is drawn by document.
    order = Window.partitionBy("sid").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    blocks = (rows.groupBy("sid", "block").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
              .withColumn("until", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .select("sid", "block", F.when(F.col("until") <= F.col("rest"), F.lit(-1.0))
                      .when(F.col("until") - F.col("words") < F.col("rest"), F.col("rest") - F.col("until") + F.col("words"))
                      .alias("room")))
    rows = rows.join(blocks, ["sid", "block"])
    edge = rows.where("room >= 0").withColumn("upto", F.sum("size").over(
        Window.partitionBy("sid").orderBy("h", "doc_id").rowsBetween(Window.unboundedPreceding, 0)))
    taken = edge.where(F.col("upto") <= F.col("room"))
    short = edge.groupBy("sid").agg(F.max(F.when(F.col("upto") <= F.col("room"), F.col("upto")).otherwise(0)).alias("got"),
                                    F.first("room").alias("room")).selectExpr("sid", "room - got as lack")
    # One more document, the one that fits what is lacking best, brings the source to its target.
    spare = (rows.where("room is null or room >= 0").join(taken.select("sid", "h", "doc_id", F.lit(True).alias("in_")),
                                                         ["sid", "h", "doc_id"], "left").where("in_ is null")
             .join(F.broadcast(short), "sid").withColumn("off", F.abs(F.col("size") - F.col("lack")))
             .where(F.col("off") < F.col("lack"))
             .groupBy("sid").agg(F.min(F.struct("off", "h", "doc_id")).alias("m")).select("sid", "m.h", "m.doc_id"))
    extra = stage(taken.select("sid", "h", "doc_id").union(spare).distinct().withColumn("one", F.lit(1)), "mix-edge")
    rows = (rows.join(extra, ["sid", "h", "doc_id"], "left")
            .withColumn("copies", F.col("passes") + F.when(F.col("room") == -1, 1).otherwise(F.coalesce("one", F.lit(0)))))
    return _deal(rows, shards, seed, most, len(totals))


def _deal(rows: DataFrame, shards: int, seed: int, most: float, n_sources: int) -> DataFrame:
    """Give every pass of every block a shard: exact quotas from the splitting tree, filled in permuted order."""
    spark = rows.sparkSession
    passes = (rows.groupBy("sid", "block").agg(F.max("copies").alias("n"))
              .select("sid", "block", F.explode(F.sequence(F.lit(1), F.greatest("n", F.lit(1)))).alias("pass")))
    order = Window.partitionBy("sid").orderBy(F.xxhash64(F.lit(seed + 1), "block", "pass"), "block", "pass")
    ranked = passes.withColumn("rank", F.row_number().over(order).cast("long"))
    counts = dict(tuple(r) for r in passes.groupBy("sid").count().collect())
    quotas = split_quotas([counts.get(i, 0) for i in range(n_sources)], shards, np.random.default_rng(seed))
    ends = np.cumsum(quotas, axis=0)
    cuts = [(i, [int(e) for e in ends[:, i]]) for i in range(n_sources)]
    cuts = F.broadcast(spark.createDataFrame(cuts, "sid int, ends array<long>"))
    shard = F.size(F.filter("ends", lambda e: e < F.col("rank")))
    dealt = (ranked.join(cuts, "sid").withColumn("shard", shard)
             .groupBy("sid", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("dealt")))
    place = F.transform(F.slice("dealt", 1, F.col("copies")),
                        lambda d: F.struct(d["shard"].alias("shard"), F.xxhash64("h", d["pass"]).alias("position")))
    places = F.when(F.col("copies") > 0, place).otherwise(F.slice(place, 1, 0))
    return rows.join(dealt, ["sid", "block"]).select(
        "doc_id", "h", "source", "size", "source_size", "target", F.col("copies").cast("long").alias("copies"), places.alias("places"))


def mix(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", seed: int = 0, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` as often as the mix takes them, with ``shard`` and ``position``.

    Rows are ordered by shard and position, a local shuffle; a large shard is
    spread over several partitions that follow each other.  Rows without
    an id are left out.  No two rows may have both the same id and the same text.
    """
    shard, position = free_name(docs, "shard"), free_name(docs, "position")
    plan = plan_mix(docs, text=text, doc_id=doc_id, seed=seed, **options)
    dealt = plan.select(F.col("doc_id").alias("_mixed"), F.col("h").alias("_hash"), F.explode("places").alias("_place"))
    return (docs.join(dealt, (F.col(doc_id) == F.col("_mixed")) & (_row_hash(doc_id, text, seed) == F.col("_hash")))
            .withColumns({shard: F.col("_place.shard"), position: F.col("_place.position")}).drop("_place", "_mixed", "_hash")
            .repartitionByRange(shard, position).sortWithinPartitions(shard, position))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mix the corpus's sources 3 : 1 : 2 to 150% of its words: words taken from every document, and its shards."""
    plan = plan_mix(read_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "source", F.transform("places", lambda p: p["shard"]).alias("shards"))
