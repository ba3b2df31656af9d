"""Which ad clicks led to payments in the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import use_utc
from ..functions.times import parse_action_time
from ..sources.tables import read_table
from ..streaming.ad_clicks import parse_ad_lines

DAY_MS = 24 * 60 * 60 * 1000


def last_before(points: DataFrame, events: DataFrame, key: str, value: str, within: int, at: str = "at") -> DataFrame:
    """``points`` with the ``value`` of the latest event of the same ``key`` at or before ``at``, at most ``within`` earlier.

    Both tables are united and the last event is carried forward in order of
    time, so nothing is joined pair by pair.  Time is cut into stretches of
    length ``within``; an event also enters the next stretch, the last one it can
    matter in, and so a key with very many rows is spread over many tasks.
    Of events at the same time the smallest ``value`` counts.  Points without a
    key or time get null.
    """
    stretch = F.floor(F.col(at) / F.lit(within)).cast("bigint")
    single = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).groupBy(key, at).agg(F.min(value).alias(value))
    single = single.withColumn("__stretch", F.explode(F.array(stretch, stretch + 1)))
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    both = (points.where(known).withColumns({"__stretch": stretch, "__is_point": F.lit(True)})
            .unionByName(single.withColumns({"__is_point": F.lit(False), "__event": F.struct(F.col(at).alias("at"), F.col(value).alias("value"))})
                         .drop(value), allowMissingColumns=True))
    carried = F.last("__event", ignorenulls=True).over(
        Window.partitionBy(key, "__stretch").orderBy(at, "__is_point").rowsBetween(Window.unboundedPreceding, 0))
    near = both.withColumn("__event", carried).where("__is_point").withColumn(
        value, F.when(F.col(at) - F.col("__event.at") <= within, F.col("__event.value")))
    return near.select(*points.columns, value).unionByName(points.where(~known), allowMissingColumns=True)


def ad_purchase_attribution(spark: SparkSession, root: str, within_ms: int = DAY_MS) -> DataFrame:
    """Clicks, credited payments and buyers of every ad.

    A payment is credited to the last ad that its user clicked beforehand, up to
    ``within_ms`` earlier.  Redelivered log lines and repeated action rows count
    once.  The row without an ad holds the payments that no click explains.
    """
    use_utc(spark)
    lines = read_table(spark, root, "ad_click_log").groupBy("line").agg(F.min("log_offset").alias("log_offset"), F.min("recv_ts").alias("recv_ts"))
    clicks = parse_ad_lines(lines).where("good and user_id is not null and ad_id is not null").select(
        "user_id", "ad_id", F.unix_millis("event_ts").alias("at"))
    payments = (read_table(spark, root, "user_visit_action").where(F.col("pay_product_ids") != "").distinct()
                .select("user_id", F.unix_millis(parse_action_time("action_time")).alias("at")))
    credited = last_before(payments, clicks, "user_id", "ad_id", within_ms)
    # One row for each buyer first, so that an ad with very many payments is no hot spot.
    paid = (credited.groupBy("ad_id", "user_id").agg(F.count("*").alias("n"))
            .groupBy("ad_id").agg(F.sum("n").alias("payments"), F.count("user_id").alias("buyers")))
    shown = clicks.groupBy("ad_id").agg(F.count("*").alias("clicks")).union(spark.createDataFrame([(None, 0)], "ad_id bigint, clicks bigint"))
    return (shown.alias("c").join(paid.alias("p"), F.col("c.ad_id").eqNullSafe(F.col("p.ad_id")), "left")
            .select("c.ad_id", "clicks", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("payments", "buyers")]))
