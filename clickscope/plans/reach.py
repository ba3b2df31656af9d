"""How many visitors each site page reached over a period, from small daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import output_root, use_utc
from ..functions.times import parse_date
from ..sources.tables import read_table

#: log2 of a summary's registers: an error of about 1.1%, in a few kilobytes for each page and day.
PRECISION = 13
PERIODS = (1, 7, 30)

SUMMARY_SCHEMA = "pageid bigint, visitors binary, day date"


def store_daily_visitors(log: DataFrame, path: str, days: Sequence[str] | None = None) -> None:
    """Write a mergeable summary of the visitors of every page and day to ``path``, one folder for each day.

    With ``days`` only these days of the log are read.  The days written replace
    their earlier summaries, and all others stay, so loading a day again changes
    nothing.  All anonymous visitors count as one.
    """
    if days is not None:
        log = log.where(F.col("date").isin(list(days)))
    views = log.where(F.col("action") == "view").select(parse_date("date").alias("day"), "pageid", F.coalesce(F.col("userid").cast("string"), F.lit("anonymous")).alias("visitor"))
    summaries = views.where(F.col("day").isNotNull()).groupBy("pageid", "day").agg(F.hll_sketch_agg("visitor", F.lit(PRECISION)).alias("visitors"))
    (summaries.select("pageid", "visitors", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def reach_by_period(summaries: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Visitors of every page over the ``periods`` (days) that end with each day, from the summaries alone."""
    days = summaries.select(F.col("day").alias("date")).distinct()
    ends = F.explode(F.sequence("day", F.date_add("day", max(periods) - 1)))
    within = summaries.withColumn("date", ends).join(days, "date")
    age = F.date_diff("date", "day")
    reach = [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col("visitors")))), F.lit(0)).alias(f"reach_{n}d") for n in periods]
    return within.groupBy("date", "pageid").agg(*reach)


def page_reach_by_period(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Estimated visitors of each page in the last 1, 7 and 30 days, for every day with views."""
    use_utc(spark)
    path = f"{(out_dir or output_root(spark)).rstrip('/')}/page_daily_visitors"
    store_daily_visitors(read_table(spark, root, "news_access"), path)
    return reach_by_period(spark.read.schema(SUMMARY_SCHEMA).parquet(path))
