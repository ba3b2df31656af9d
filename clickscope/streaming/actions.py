"""Action-log streams: search-term counts and top products per category in sliding windows.

Windows are 60 seconds long and start every 10 seconds (aligned to the
epoch), so each event lies in six windows.  Events are counted once, per
10-second slot; a window's count is the sum of its six slots.  The streaming
aggregation keeps its running counts in Spark's state store and emits changed
rows in update mode; since counts only grow, a key's largest count is its latest.  Without a watermark no event is
dropped as late; give ``late_delay`` to bound the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import parse_action_time
from ..operators.relational import top_n_per_group
from ..operators.sinks import read_batches, write_batch
from .common import run_available, run_folder, stream_table

ACTION_SCHEMA = (
    "date string, user_id bigint, session_id string, page_id bigint, action_time string, "
    "search_keyword string, click_category_id bigint, click_product_id bigint, "
    "order_category_ids string, order_product_ids string, pay_category_ids string, "
    "pay_product_ids string, city_id bigint"
)
WINDOW_LENGTH = "60 seconds"
WINDOW_SLIDE = "10 seconds"


def _slot_counts(events: DataFrame, keys: list[str], late_delay: str | None) -> DataFrame:
    if late_delay:
        events = events.withWatermark("t", late_delay)
    slot = F.window("t", WINDOW_SLIDE)
    return events.groupBy(slot.alias("w"), *keys).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("slot"), *keys, F.col("n").cast("bigint").alias("n"))


def _window_sums(slots: DataFrame, keys: list[str]) -> DataFrame:
    """Counts per sliding window from the counts of its slots."""
    w = F.window("slot", WINDOW_LENGTH, WINDOW_SLIDE)
    return slots.groupBy(w.alias("w"), *keys).agg(F.sum("n").cast("bigint").alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "n")


def _run(spark: SparkSession, root: str, job: str, counts_of, schema: str, keys: list[str],
         late_delay: str | None, run_dir: str | None, max_files_per_trigger: int | None) -> DataFrame:
    source = f"{root.rstrip('/')}/user_visit_action.parquet"
    folder = run_folder(spark, job, run_dir)
    stream = stream_table(spark, source, ACTION_SCHEMA, max_files_per_trigger)
    timed = stream.withColumn("t", parse_action_time("action_time")).where(F.col("t").isNotNull())
    counts = _slot_counts(counts_of(timed), keys, late_delay)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/counts", batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(sink), f"{folder}/checkpoint")
    latest = read_batches(spark, f"{folder}/counts", schema).groupBy("slot", *keys).agg(F.max("n").alias("n"))
    return _window_sums(latest, keys)


def stream_hot_terms(spark: SparkSession, root: str, late_delay: str | None = None,
                     run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Search-term counts per sliding window; every count is kept."""
    def terms(t: DataFrame) -> DataFrame:
        kw = F.col("search_keyword")
        return t.where(kw.isNotNull() & (kw != "")).select("t", kw.alias("term"))
    counts = _run(spark, root, "stream_hot_terms", terms,
                  "slot timestamp, term string, n bigint",
                  ["term"], late_delay, run_dir, max_files_per_trigger)
    return counts.select("window_start", "window_end", "term", F.col("n").alias("term_count"))


def stream_category_top_products(spark: SparkSession, root: str, n: int = 3, late_delay: str | None = None,
                                 run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Top ``n`` clicked products per category in each sliding window."""
    def clicks(t: DataFrame) -> DataFrame:
        return (t.where(F.col("click_category_id").isNotNull() & F.col("click_product_id").isNotNull())
                .select("t", F.col("click_category_id").alias("category_id"),
                        F.col("click_product_id").alias("product_id")))
    counts = _run(spark, root, "stream_category_top_products", clicks,
                  "slot timestamp, category_id bigint, product_id bigint, n bigint",
                  ["category_id", "product_id"], late_delay, run_dir, max_files_per_trigger)
    top = top_n_per_group(counts, ["window_start", "category_id"], [F.desc("n"), F.asc("product_id")], n)
    return top.select("window_start", "window_end", "category_id", "rank", "product_id",
                      F.col("n").alias("click_count"))
