"""Site log stream: views, visitors, registrations and one-view visitors per event-time window.

Each micro-batch is reduced in one aggregation to event counts per window and
action, views also per page and visitor, which are added to a table.
Distinct visitors and one-view visitors are then exact aggregates over the
accumulated per-visitor counts, so no event is dropped as late and a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sinks import read_batches, summed, write_batch
from .common import run_available, run_folder, stream_table

NEWS_SCHEMA = "date string, ts_ms bigint, userid bigint, pageid bigint, section string, action string"
#: Tumbling window length used when none is given (the feed's batch length).
DEFAULT_WINDOW = "5 seconds"

ACTIVITY_SCHEMA = ("window_start timestamp, window_end timestamp, action string, pageid bigint, userid bigint, "
                   "events bigint")
WINDOW_KEYS = ["window_start", "window_end"]
ACTIVITY_KEYS = [*WINDOW_KEYS, "action", "pageid", "userid"]


def batch_activity(log: DataFrame, length: str) -> DataFrame:
    """Events per window and action; views also per page and visitor (null visitor kept as its own value)."""
    w = F.window(F.timestamp_millis("ts_ms"), length)
    of_view = lambda c: F.when(F.col("action") == "view", F.col(c)).alias(c)
    return (log.select(w.start.alias("window_start"), w.end.alias("window_end"), "action", of_view("pageid"), of_view("userid"))
            .groupBy(*ACTIVITY_KEYS).agg(F.count(F.lit(1)).alias("events")))


def run_site_stream(spark: SparkSession, root: str, length: str = DEFAULT_WINDOW,
                    run_dir: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Consume the site log as a stream and return the run folder holding its tables."""
    source = f"{root.rstrip('/')}/news_access.parquet"
    folder = run_folder(spark, f"news_realtime-{length.replace(' ', '')}", run_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_activity(batch, length), f"{folder}/activity", batch_id)

    log = stream_table(spark, source, NEWS_SCHEMA, max_files_per_trigger)
    run_available(log.writeStream.foreachBatch(sink), f"{folder}/checkpoint")
    return folder


def site_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Views per window, page and visitor; registrations per window; and every window with an event."""
    activity = summed(read_batches(spark, f"{folder}/activity", ACTIVITY_SCHEMA), ACTIVITY_KEYS, "events")
    visits = activity.where("action = 'view'").select(*WINDOW_KEYS, "pageid", "userid", F.col("events").alias("views"))
    regs = activity.where("action = 'register'").select(*WINDOW_KEYS, F.col("events").alias("registrations"))
    return visits, regs, activity.select(*WINDOW_KEYS).distinct()


def _visitors(visits: DataFrame) -> DataFrame:
    """Per window and visitor: views over all pages."""
    return visits.groupBy(*WINDOW_KEYS, "userid").agg(F.sum("views").alias("views"))


def stream_page_views(spark: SparkSession, root: str, length: str = DEFAULT_WINDOW,
                      run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Views per page in each window."""
    visits, _, _ = site_tables(spark, run_site_stream(spark, root, length, run_dir, max_files_per_trigger))
    return visits.groupBy(*WINDOW_KEYS, "pageid").agg(F.sum("views").cast("bigint").alias("pv"))


def stream_page_visitors(spark: SparkSession, root: str, length: str = DEFAULT_WINDOW,
                         run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct visitors per page in each window, anonymous views as one visitor."""
    visits, _, _ = site_tables(spark, run_site_stream(spark, root, length, run_dir, max_files_per_trigger))
    return visits.groupBy(*WINDOW_KEYS, "pageid").agg(F.count(F.lit(1)).alias("uv"))


def stream_registrations(spark: SparkSession, root: str, length: str = DEFAULT_WINDOW,
                         run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Registrations in each window that has any."""
    _, regs, _ = site_tables(spark, run_site_stream(spark, root, length, run_dir, max_files_per_trigger))
    return regs


def stream_bounces(spark: SparkSession, root: str, length: str = DEFAULT_WINDOW,
                   run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Visitors and one-view visitors in each window with a view."""
    visits, _, _ = site_tables(spark, run_site_stream(spark, root, length, run_dir, max_files_per_trigger))
    return _visitors(visits).groupBy(*WINDOW_KEYS).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("views") == 1).cast("bigint").alias("one_view_visitors"))


def news_realtime_stats(spark: SparkSession, root: str, length: str = DEFAULT_WINDOW,
                        run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per window: page views, visitors, registrations and one-view visitors."""
    visits, regs, events = site_tables(spark, run_site_stream(spark, root, length, run_dir, max_files_per_trigger))
    views = _visitors(visits).groupBy(*WINDOW_KEYS).agg(
        F.sum("views").cast("bigint").alias("page_views"),
        F.count(F.lit(1)).alias("unique_visitors"),
        F.count_if(F.col("views") == 1).cast("bigint").alias("one_view_visitors"))
    j = events.select(*WINDOW_KEYS).join(views, WINDOW_KEYS, "left").join(regs, WINDOW_KEYS, "left")
    return j.select(
        *WINDOW_KEYS,
        F.coalesce("page_views", F.lit(0)).cast("bigint").alias("page_views"),
        F.coalesce("unique_visitors", F.lit(0)).cast("bigint").alias("unique_visitors"),
        F.coalesce("registrations", F.lit(0)).cast("bigint").alias("registrations"),
        F.coalesce("one_view_visitors", F.lit(0)).cast("bigint").alias("one_view_visitors"))
