"""Product recommendations from what users clicked, ordered and paid for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import Materialized
from ..functions.lists import id_items
from ..operators.relational import top_n_per_group
from ..sources.tables import read_table

#: How much a click, an order and a payment say about a user's taste.
WEIGHTS = {"click": 1.0, "order": 3.0, "pay": 5.0}

#: Users and products that are compared in one go.
USER_BLOCK, PRODUCT_BLOCK = 4096, 1 << 17
#: Of so many neighbouring scores, only the best is looked at first.
SCORE_GROUP = 128


def product_interest(actions: DataFrame) -> DataFrame:
    """(user_id, product_id, interest) for every product a user clicked, ordered or paid for.

    List items that are no integers are dropped, as are rows without a user.
    A busy user's rows are summed up before they are shuffled.
    """
    none = F.array().cast("array<bigint>")
    clicked = F.when(F.col("click_product_id").isNotNull(), F.array("click_product_id")).otherwise(none)
    lists = {"click": clicked, "order": F.coalesce(id_items("order_product_ids"), none), "pay": F.coalesce(id_items("pay_product_ids"), none)}

    def weighted(ids: Column, weight: float) -> Column:
        return F.transform(ids, lambda x: F.struct(x.alias("product_id"), F.lit(weight).alias("w")))

    tagged = [weighted(ids, WEIGHTS[kind]) for kind, ids in lists.items()]
    return (actions.where(F.col("user_id").isNotNull()).select("user_id", F.inline(F.concat(*tagged)))
            .groupBy("user_id", "product_id").agg(F.sum("w").alias("interest")))


def number_ids(ids: DataFrame, out: str) -> Materialized:
    """The distinct values of a one-column table with numbers from 0 on, without bringing them together.

    Each task numbers its own values; the driver only adds up the tasks' sizes.
    """
    placed = Materialized(ids.distinct().withColumn("__place", F.monotonically_increasing_id()), f"places-{out}")
    part = F.shiftright("__place", 33)
    before, starts = 0, []
    for p, n in sorted(placed.df.groupBy(part).count().collect()):
        starts.append((p, before))
        before += n
    starts = F.broadcast(ids.sparkSession.createDataFrame(starts, "__part bigint, __before bigint"))  # one row for each task
    number = (F.col("__before") + F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))).cast("int")
    numbered = Materialized(placed.df.join(starts, part == F.col("__part")).select(*ids.columns, number.alias(out)), out)
    placed.release()
    return numbered


def best_scores(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` best scores of each row, in any order; the row length is a multiple of ``SCORE_GROUP``.

    The best ``k`` lie in the ``k`` groups with the highest tops, so only those are searched.
    """
    groups = scores.reshape(len(scores), -1, SCORE_GROUP)
    n = min(k, groups.shape[1])
    high = np.argpartition(-groups.max(axis=2), n - 1, axis=1)[:, :n]
    columns = (high[:, :, None] * SCORE_GROUP + np.arange(SCORE_GROUP)).reshape(len(scores), -1)
    found = np.take_along_axis(scores, columns, axis=1)
    n = min(k, found.shape[1])
    return np.take_along_axis(columns, np.argpartition(-found, n - 1, axis=1)[:, :n], axis=1)


def search_blocks(k: int, rank: int):
    """For each pair of a block of users and a block of products, every user's ``k`` best products that they have not touched."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                users, tastes, touched, products, traits = (batch[c][i].values for c in ("users", "tastes", "touched", "products", "traits"))
                users, products = users.to_numpy(), products.to_numpy()
                tastes, traits = (x.flatten().to_numpy().reshape(-1, rank) for x in (tastes, traits))
                order = np.argsort(products)
                products = products[order]
                width = -(-len(products) // SCORE_GROUP) * SCORE_GROUP
                across = np.zeros((rank, width), np.float32)
                across[:, :len(products)] = traits[order].T
                lengths, touched = touched.value_lengths().to_numpy(), touched.flatten().to_numpy()
                column = np.minimum(np.searchsorted(products, touched), len(products) - 1)
                here = products[column] == touched
                row, column = np.repeat(np.arange(len(users)), lengths)[here], column[here]
                for start in range(0, len(users), 64):
                    scores = tastes[start:start + 64] @ across
                    scores[:, len(products):] = -np.inf
                    own = slice(*np.searchsorted(row, [start, start + 64]))
                    scores[row[own] - start, column[own]] = -np.inf
                    best = best_scores(scores, k)
                    rating = np.take_along_axis(scores, best, axis=1)
                    r, c = np.nonzero(rating > -np.inf)
                    yield pa.RecordBatch.from_arrays([pa.array(users[start + r]), pa.array(products[best[r, c]]), pa.array(rating[r, c])], ["user", "product", "rating"])
    return search


def best_unseen(users: DataFrame, products: DataFrame, touched: DataFrame, k: int, rank: int) -> DataFrame:
    """(user, product, rating): the ``k`` products that a user has not touched whose features fit theirs best, and some more.

    ``users`` and ``products`` have ``id`` and ``features``.  All of them are
    compared, block by block; a task holds one block of each.
    """
    own = touched.groupBy(F.col("user").alias("id")).agg(F.collect_list("product").alias("touched"))

    def blocks(rows: DataFrame, size: int) -> DataFrame:
        """One row for each block, each in a partition of its own as far as chance has it."""
        n = rows.agg(F.max("id")).first()[0] // size + 1
        return rows.groupBy(F.floor(F.col("id") / size)).agg(F.collect_list(F.struct(*rows.columns)).alias("b")).repartition(n)

    asked = blocks(users.join(own, "id"), USER_BLOCK).select(F.col("b.id").alias("users"), F.col("b.features").alias("tastes"), F.col("b.touched").alias("touched"))
    offered = blocks(products, PRODUCT_BLOCK).select(F.col("b.id").alias("products"), F.col("b.features").alias("traits"))
    return asked.crossJoin(offered).mapInArrow(search_blocks(k, rank), "user int, product int, rating float")


def recommend_unseen(interest: DataFrame, k: int = 10, rank: int = 16, iterations: int = 8, seed: int = 1) -> DataFrame:
    """(user_id, rank, product_id, score): for every user the ``k`` best products that they have not touched.

    Alternating least squares learns a few hidden tastes of users and products.
    Nobody gets fewer than ``k`` unless fewer exist.
    """
    users, products = number_ids(interest.select("user_id"), "user"), number_ids(interest.select("product_id"), "product")
    touched = Materialized(interest.join(users.df, "user_id").join(products.df, "product_id").select("user", "product", F.col("interest").cast("float").alias("interest")), "interest")
    if products.df.isEmpty():
        return interest.sparkSession.createDataFrame([], "user_id bigint, rank int, product_id bigint, score double")
    als = ALS(userCol="user", itemCol="product", ratingCol="interest", implicitPrefs=True, alpha=10.0, regParam=0.05, rank=rank, maxIter=iterations, seed=seed)
    model = als.fit(touched.df)
    found = best_unseen(model.userFactors, model.itemFactors, touched.df, k, rank)
    best = top_n_per_group(found, "user", [F.desc("rating"), F.asc("product")], k)
    named = best.join(users.df, "user").join(products.df, "product")
    return named.select("user_id", F.col("rank").cast("int").alias("rank"), "product_id", F.col("rating").cast("double").alias("score"))


def user_product_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``k`` products for every shop user, learned from all clicks, orders and payments."""
    return recommend_unseen(product_interest(read_table(spark, root, "user_visit_action")), k)
