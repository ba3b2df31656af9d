"""Site traffic reports from the news access log: views, visitors, sign-ups, bounces.

A view is a row whose action is exactly ``view`` and a registration exactly
``register``; other spellings are neither.  A null user on a view is an
anonymous visitor, and all anonymous views together count as one visitor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import output_root, use_utc
from ..functions.ratios import rounded_ratio
from ..operators.relational import count_distinct_by_key
from ..sources.tables import read_table

#: Report date used when none is given.
DEFAULT_REPORT_DATE = "2024-03-15"



def is_view() -> Column:
    return F.col("action") == F.lit("view")


def is_register() -> Column:
    return F.col("action") == F.lit("register")


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "news_access")


def _day_views(spark: SparkSession, root: str, report_date: str) -> DataFrame:
    return _log(spark, root).where((F.col("date") == F.lit(report_date)) & is_view())


def page_views(views: DataFrame, keys: list[str]) -> DataFrame:
    return views.groupBy(*keys).agg(F.count(F.lit(1)).alias("pv"))


def page_visitors(views: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct visitors per key, anonymous views counting as one visitor."""
    return count_distinct_by_key(views, keys, "userid", out="uv")


def daily_page_views(spark: SparkSession, root: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Views per page on ``report_date``, busiest first."""
    return page_views(_day_views(spark, root, report_date), ["pageid"]) \
        .orderBy(F.desc("pv"), F.asc_nulls_last("pageid"))


def daily_page_visitors(spark: SparkSession, root: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Distinct visitors per page on ``report_date``, most visited first."""
    return page_visitors(_day_views(spark, root, report_date), ["pageid"]) \
        .orderBy(F.desc("uv"), F.asc_nulls_last("pageid"))


def daily_section_views(spark: SparkSession, root: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Views per section on ``report_date``, busiest first."""
    return page_views(_day_views(spark, root, report_date), ["section"]) \
        .orderBy(F.desc("pv"), F.asc_nulls_first("section"))


def daily_registration_rate(spark: SparkSession, root: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Registrations over anonymous views on ``report_date`` (may exceed 1)."""
    day = _log(spark, root).where(F.col("date") == F.lit(report_date))
    agg = day.agg(F.count_if(is_register()).alias("registrations"),
                  F.count_if(is_view() & F.col("userid").isNull()).alias("anonymous_views"))
    return agg.select(F.lit(report_date).cast("date").alias("report_date"),
                      F.col("registrations").cast("bigint"), F.col("anonymous_views").cast("bigint"),
                      rounded_ratio("registrations", "anonymous_views").alias("registration_rate"))


def daily_bounce_rate(spark: SparkSession, root: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Signed-in users with one view over signed-in views on ``report_date``."""
    views = _day_views(spark, root, report_date).where(F.col("userid").isNotNull())
    per_user = views.groupBy("userid").agg(F.count(F.lit(1)).alias("n"))
    agg = per_user.agg(F.count_if(F.col("n") == 1).cast("bigint").alias("one_view_users"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("signed_in_views"))
    return agg.select(F.lit(report_date).cast("date").alias("report_date"), "one_view_users",
                      "signed_in_views", rounded_ratio("one_view_users", "signed_in_views").alias("bounce_rate"))


def daily_summary(log: DataFrame) -> DataFrame:
    """Per date: views, visitors, registrations, anonymous views, one-view users, rates.

    One aggregation to (date, user) rows, then one to dates: both are
    partial aggregations, so a heavy account is combined map-side.
    """
    per_user = log.groupBy("date", "userid").agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_register()).alias("regs"))
    signed = F.col("userid").isNotNull()

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    daily = per_user.groupBy("date").agg(
        total(F.col("views")).alias("page_views"),
        F.count_if(F.col("views") > 0).cast("bigint").alias("unique_visitors"),
        total(F.col("regs")).alias("registrations"),
        total(F.when(~signed, F.col("views"))).alias("anonymous_views"),
        F.count_if(signed & (F.col("views") == 1)).cast("bigint").alias("one_view_users"),
        total(F.when(signed, F.col("views"))).alias("signed_in_views"),
    )
    return daily.select(
        "date", "page_views", "unique_visitors", "registrations", "anonymous_views",
        rounded_ratio("registrations", "anonymous_views").alias("registration_rate"),
        "one_view_users", "signed_in_views",
        rounded_ratio("one_view_users", "signed_in_views").alias("bounce_rate"))


def site_daily_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Daily report for every date, with per-page and per-section breakdowns written beside it."""
    out = (out_dir or output_root(spark)).rstrip("/")
    log = _log(spark, root)
    views = log.where(is_view())
    # one row per visitor first; views without a page are a page of their own
    pages = (views.groupBy("date", "pageid", "userid").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("date", "pageid").agg(F.sum("n").alias("views"), F.count(F.lit(1)).alias("visitors")))
    pages.write.mode("overwrite").partitionBy("date").parquet(f"{out}/site_daily_page_report")
    page_views(views, ["date", "section"]).write.mode("overwrite").partitionBy("date") \
        .parquet(f"{out}/site_daily_section_report")
    daily_summary(log).write.mode("overwrite").parquet(f"{out}/site_daily_report")
    return spark.read.parquet(f"{out}/site_daily_report")


def approx_daily_page_visitors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Views and approximate distinct visitors per date and page over the whole log.

    HyperLogLog++ sketches merge map-side, so memory per group is fixed no
    matter how many visitors a page has; anonymous views add one visitor.
    """
    views = _log(spark, root).where(is_view())
    return views.groupBy("date", "pageid").agg(
        F.count(F.lit(1)).alias("views"),
        (F.approx_count_distinct("userid", rsd)
         + F.max(F.col("userid").isNull().cast("int"))).cast("bigint").alias("approx_uv"))
