"""Text logs: the app traffic log per device and the search keyword log per date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import use_utc
from ..functions.lists import words
from ..functions.times import parse_date
from ..operators.relational import count_distinct_by_key, top_k, top_n_per_group
from ..sources.catalog import load_table, save_table
from ..sources.text import read_lines

def device_order() -> list[Column]:
    """Upload, download, first time (all descending), then device id."""
    return [F.desc("up_total"), F.desc("down_total"), F.desc("first_time"), F.asc("device_id")]


def parse_device_lines(lines: DataFrame) -> DataFrame:
    """``epoch_ms<TAB>device<TAB>up<TAB>down`` lines to typed rows plus a ``valid`` flag.

    One trailing carriage return is removed; fields are trimmed; the line is
    valid with exactly four fields, an integer time, a device id and
    non-negative integer traffic.  Device ids are lower-cased.
    """
    f = F.split(F.regexp_replace(F.col("line"), "\r$", ""), "\t", -1)
    ts, dev = F.trim(F.get(f, 0)).try_cast("bigint"), F.lower(F.trim(F.get(f, 1)))
    up, down = F.trim(F.get(f, 2)).try_cast("bigint"), F.trim(F.get(f, 3)).try_cast("bigint")
    valid = ((F.size(f) == 4) & ts.isNotNull() & (dev != "") & (up >= 0) & (down >= 0))
    return lines.select(F.coalesce(valid, F.lit(False)).alias("valid"), ts.alias("epoch_ms"),
                        dev.alias("device_id"), up.alias("up"), down.alias("down"))


def device_totals(parsed: DataFrame) -> DataFrame:
    """Per device: first time seen, total upload, total download."""
    return parsed.where("valid").groupBy("device_id").agg(
        F.timestamp_millis(F.min("epoch_ms")).alias("first_time"),
        F.sum("up").cast("bigint").alias("up_total"),
        F.sum("down").cast("bigint").alias("down_total"))


def _device_lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_lines(spark, root, "device_log")


def device_traffic(spark: SparkSession, root: str) -> DataFrame:
    """First time, upload and download per device of the traffic log."""
    return device_totals(parse_device_lines(_device_lines(spark, root)))


def device_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Valid and skipped lines and total traffic over the whole log."""
    p = parse_device_lines(_device_lines(spark, root))
    good = F.col("valid")

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(F.when(good, c)), F.lit(0)).cast("bigint")

    return p.agg(F.count_if(good).cast("bigint").alias("valid_lines"),
                 F.count_if(~good).cast("bigint").alias("skipped_lines"),
                 total(F.col("up")).alias("up_total"), total(F.col("down")).alias("down_total"))


def device_top10_traffic(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` devices with most upload (then download, later first time, id)."""
    top = top_k(device_traffic(spark, root), device_order(), k)
    return top.select("rank", "device_id", "first_time", "up_total", "down_total")


def parse_keyword_lines(lines: DataFrame) -> DataFrame:
    """``date keyword user`` lines: tokens on single spaces, empty tokens dropped, exactly three."""
    t = words("line", " ")
    return (lines.select(t.alias("t")).where(F.size("t") == 3)
            .select(F.get("t", 0).alias("date"), F.get("t", 1).alias("keyword"), F.get("t", 2).alias("user")))


def keyword_top3(parsed: DataFrame, n: int = 3) -> DataFrame:
    """Per date, the ``n`` keywords with most distinct users (ties by keyword)."""
    uv = count_distinct_by_key(parsed, ["date", "keyword"], "user", out="uv")
    return top_n_per_group(uv, "date", [F.desc("uv"), F.asc("keyword")], n) \
        .select("date", "keyword", F.col("uv").cast("bigint"), "rank")


def daily_keyword_top3(spark: SparkSession, root: str, table: str = "daily_keyword_top3") -> DataFrame:
    """Save the top three keywords of each date as a catalog table and read it back."""
    top = keyword_top3(parse_keyword_lines(read_lines(spark, root, "keyword_log")))
    return save_table(top, table)


def load_keyword_log_table(spark: SparkSession, root: str, table: str = "keyword_log_typed") -> DataFrame:
    """Drop, create and bulk-load a typed catalog table from the keyword log."""
    p = parse_keyword_lines(read_lines(spark, root, "keyword_log"))
    typed = p.select(parse_date("date").alias("search_date"), "keyword",
                     F.col("user").try_cast("bigint").alias("user_id"))
    typed = typed.where(F.col("search_date").isNotNull() & F.col("user_id").isNotNull())
    return load_table(spark, typed, table, "search_date DATE, keyword STRING, user_id BIGINT")
