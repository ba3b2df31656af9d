"""Audit of the raw action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import Materialized, use_utc
from ..functions.times import parse_action_time, parse_date
from ..operators.relational import observed_counters
from ..sources.tables import ACTION_COLUMNS, read_table

#: What an id column of the log should be known to: table and column.
KNOWN_IDS = {"user_id": ("user_info", "user_id"), "click_product_id": ("product_info", "product_id"), "city_id": ("city_info", "city_id")}
UNKNOWN_COUNTS = {"user_id": "unknown_users", "click_product_id": "unknown_products", "city_id": "unknown_cities"}


def action_log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per filing date: rows, repeated rows, unreadable times, late filings, and missing or unknown ids.

    Equal rows are counted together in the only pass over the log.  All ids to
    be looked up then become rows of one table, summed up by date and id, so one
    join tests them all and a busy user or hot product is a single row.  The
    pass also counts its input, and the job fails if the report does not add
    up to it.
    """
    use_utc(spark)
    log, seen = observed_counters(read_table(spark, root, "user_visit_action").select(*ACTION_COLUMNS), "action-log", {"rows": F.count(F.lit(1))})
    rows = Materialized(log.groupBy(*ACTION_COLUMNS).agg(F.count("*").alias("copies")), "counted-actions")
    at = parse_action_time("action_time")
    sum_if = lambda test: F.sum(F.when(test, F.col("copies")).otherwise(0))
    by_date = rows.df.groupBy("date").agg(
        F.sum("copies").alias("row_count"), F.sum(F.col("copies") - 1).alias("repeated_rows"), sum_if(at.isNull()).alias("unreadable_times"),
        sum_if(F.to_date(at) < parse_date("date")).alias("late_rows"), sum_if(F.col("user_id").isNull()).alias("null_users"))

    ids = F.inline(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("id")) for c in KNOWN_IDS]))
    used = rows.df.select("date", "copies", ids).where("id is not null").groupBy("date", "kind", "id").agg(F.sum("copies").alias("n"))
    known = None
    for column, (table, key) in KNOWN_IDS.items():
        one = read_table(spark, root, table).select(F.lit(column).alias("kind"), F.col(key).alias("id"))
        known = one if known is None else known.union(one)
    unknown = used.join(known, ["kind", "id"], "left_anti").groupBy("date").agg(
        *[F.sum(F.when(F.col("kind") == c, F.col("n"))).alias(out) for c, out in UNKNOWN_COUNTS.items()])
    joined = by_date.alias("d").join(unknown.alias("u"), F.col("d.date").eqNullSafe(F.col("u.date")), "left")
    report = Materialized(joined.select("d.*", *[F.coalesce(c, F.lit(0)).alias(c) for c in UNKNOWN_COUNTS.values()]), "action-log-quality")
    rows.release()
    reported = report.df.agg(F.coalesce(F.sum("row_count"), F.lit(0))).first()[0]
    if reported != seen.get["rows"]:
        raise RuntimeError(f"the report covers {reported} of {seen.get['rows']} rows of the action log")
    return report.df
