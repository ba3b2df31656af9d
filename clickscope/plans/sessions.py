"""Session analysis: summaries, cohort filter, length shares, stratified sample, top categories.

A session is the set of actions sharing a supplied ``session_id`` (there is
no inactivity-gap sessionisation).  Rows are first cut to the date range, so
a session crossing a range edge keeps only its in-range rows.  Every step is
a DataFrame transformation; only the one task row is read on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import Materialized, output_root, use_utc
from ..functions.lists import id_items, joined_text
from ..functions.ratios import rounded_ratio
from ..functions.times import parse_action_time, seconds_between
from ..operators.relational import (
    all_of, optional_any, optional_equal, optional_range, scan_date_range, top_n_per_group,
)
from ..operators.sinks import path_exists, replace_task_rows
from ..sources.tables import ACTION_COLUMNS, DETAIL_COLUMNS, read_table
from .params import TaskParams, load_task

#: Type of the tasks that these jobs run; without a task id they take the first finished one.
TASK_TYPE = "session"
#: Sample size of the stratified sample (sessions over the whole range).
DEFAULT_SAMPLE_SIZE = 1000
DEFAULT_SEED = 17

#: Visit-length buckets: label and inclusive seconds (``None`` = no upper bound).
DURATION_BUCKETS = [
    ("1s_3s", 0, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9), ("10s_30s", 10, 30),
    ("30s_60s", 31, 60), ("1m_3m", 61, 180), ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800), ("30m", 1801, None),
]
#: Step-length buckets: label and inclusive step counts.
STEP_BUCKETS = [
    ("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 30),
    ("30_60", 31, 60), ("60", 61, None),
]

SUMMARY_COLUMNS = ["session_id", "user_id", "search_keywords", "click_category_ids",
                   "start_time", "visit_length", "step_length"]
PROFILE_COLUMNS = SUMMARY_COLUMNS + ["age", "professional", "city", "sex"]


# --- DataFrame functions -------------------------------------------------------------

def range_actions(actions: DataFrame, start: str | None, end: str | None) -> DataFrame:
    return scan_date_range(actions, start, end)


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """One row per session: user, keywords, clicked categories, start, length, steps.

    One hash aggregation with map-side partial aggregation, so a long session
    of a heavy account is combined in each map task before the shuffle.
    """
    t = parse_action_time("action_time")
    kw = F.col("search_keyword")
    agg = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.array_sort(F.collect_set(F.when(kw != "", kw))).alias("search_keywords"),
        F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
        F.min(t).alias("start_time"),
        F.max(t).alias("__end"),
        F.count(F.lit(1)).alias("step_length"),
    )
    return agg.select(
        "session_id", "user_id", "search_keywords", "click_category_ids", "start_time",
        seconds_between("__end", "start_time").cast("bigint").alias("visit_length"),
        "step_length",
    )


def attach_profiles(summary: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join to user profiles; users listed twice are identical copies, kept once."""
    profiles = (users.select("user_id", "age", "professional", "city", "sex")
                .where(F.col("user_id").isNotNull())
                .dropDuplicates(["user_id"]))
    return summary.join(profiles, "user_id", "inner").select(*PROFILE_COLUMNS)


def cohort_condition(p: TaskParams) -> Column:
    """AND of the task's set tests; unset parameters add no test; null data fails."""
    return all_of([
        optional_range(F.col("age"), p.start_age, p.end_age),
        optional_any(F.col("professional"), p.professionals),
        optional_any(F.col("city"), p.cities),
        optional_equal(F.col("sex"), p.sex),
        optional_any(F.col("search_keywords"), p.keywords, is_array=True),
        optional_any(F.col("click_category_ids"), p.category_ids, is_array=True),
    ])


def cohort_sessions(actions: DataFrame, users: DataFrame, p: TaskParams) -> DataFrame:
    """Sessions of the task's range that pass its cohort tests."""
    summary = summarize_sessions(range_actions(actions, p.start_date, p.end_date))
    return attach_profiles(summary, users).where(cohort_condition(p))


def cohort_actions(actions: DataFrame, kept: DataFrame, p: TaskParams) -> DataFrame:
    """In-range raw actions of the kept sessions, each input row once."""
    return (range_actions(actions, p.start_date, p.end_date)
            .join(kept.select("session_id"), "session_id", "left_semi")
            .select(*ACTION_COLUMNS))


def length_stats(kept: DataFrame) -> DataFrame:
    """One row: session count and the share of sessions in each length bucket."""
    vl, sl = F.col("visit_length"), F.col("step_length")

    def in_bucket(c: Column, lo: int, hi: int | None) -> Column:
        return (c >= lo) if hi is None else c.between(lo, hi)

    counts = [F.count(F.lit(1)).alias("session_count")]
    counts += [F.count_if(in_bucket(vl, lo, hi)).alias(f"v_{n}") for n, lo, hi in DURATION_BUCKETS]
    counts += [F.count_if(in_bucket(sl, lo, hi)).alias(f"s_{n}") for n, lo, hi in STEP_BUCKETS]
    agg = kept.agg(*counts)
    n = F.col("session_count")
    return agg.select(
        n.cast("bigint").alias("session_count"),
        *[rounded_ratio(f"v_{b}", n).alias(f"visit_length_{b}_ratio") for b, _, _ in DURATION_BUCKETS],
        *[rounded_ratio(f"s_{b}", n).alias(f"step_length_{b}_ratio") for b, _, _ in STEP_BUCKETS],
    )


def sample_quotas(kept: DataFrame, n: int) -> DataFrame:
    """Sessions and sample quota per start date and hour.

    ``per_day = n div days``; ``quota = min(hour_count, hour_count * per_day div day_count)``.
    The per-hour table has at most 24 rows per day, so its windows are tiny;
    days are counted by their first hour.
    """
    hours = (kept.where(F.col("start_time").isNotNull())
             .groupBy(F.to_date("start_time").alias("date"), F.hour("start_time").alias("hour"))
             .agg(F.count(F.lit(1)).alias("hour_count")))
    day_count = F.sum("hour_count").over(Window.partitionBy("date"))
    first_hour = F.row_number().over(Window.partitionBy("date").orderBy("hour")) == 1
    with_days = (hours.withColumns({"day_count": day_count, "__first": first_hour})
                 .withColumn("__days", F.count_if("__first").over(Window.partitionBy())))
    per_day = (F.lit(int(n)) / F.col("__days")).cast("bigint")
    quota = F.least(F.col("hour_count"),
                    (F.col("hour_count") * per_day / F.col("day_count")).cast("bigint"))
    return with_days.select("date", "hour", "hour_count", "day_count", quota.alias("quota"))


def stratified_sample(kept: DataFrame, quotas: DataFrame, seed: int | str, salts: int = 16,
                      most: int | None = None) -> DataFrame:
    """Exactly ``quota`` sessions per start hour, uniformly, without replacement.

    Sessions are ordered within their hour by ``md5(seed:session_id)``, a
    seeded pseudo-random permutation that any engine reproduces, and the first
    ``quota`` are kept.  Each hour is first cut to ``quota`` rows per salt
    bucket (a hash of the session id), so a crowded hour is ranked in
    ``salts`` tasks and the final per-hour ranking sees at most
    ``salts * quota`` rows.  Quotas are one row per hour, a bounded broadcast.
    ``most``, an upper bound on every quota (the sample size), lets Spark cut
    each salt bucket and hour to that many rows in the map tasks, before
    each shuffle.  ``seed`` may name a column of ``kept``; each of its values
    is then a draw of its own.
    """
    draws = [seed] if isinstance(seed, str) else []
    keyed = kept.where(F.col("start_time").isNotNull()).withColumns({
        "date": F.to_date("start_time"), "hour": F.hour("start_time"),
        "__r": F.md5(F.concat((F.col(seed) if draws else F.lit(seed)).cast("string"), F.lit(":"), F.col("session_id"))),
        "__salt": F.pmod(F.xxhash64("session_id"), F.lit(salts)),
    })
    order = ["__r", "session_id"]
    w_salt = Window.partitionBy(*draws, "date", "hour", "__salt").orderBy(*order)
    w_hour = Window.partitionBy(*draws, "date", "hour").orderBy(*order)
    quota = F.broadcast(quotas.select("date", "hour", "quota").where(F.col("quota") > 0))
    cut = F.col("__rn") <= F.col("quota")
    if most is not None:
        cut = cut & (F.col("__rn") <= F.lit(int(most)))
    return (keyed.join(quota, ["date", "hour"])
            .withColumn("__rn", F.row_number().over(w_salt)).where(cut)
            .withColumn("__rn", F.row_number().over(w_hour)).where(cut)
            .drop("__rn", "__r", "__salt", "quota"))


def category_counts(actions: DataFrame, *keys: str) -> DataFrame:
    """Click, order and pay counts of every category seen in any role, per ``keys``; absent roles are 0.

    Each action is exploded once into (category, role flags) rows; list items
    and repeated rows count each time.
    """
    def tagged(ids: Column, click: int, order: int, pay: int) -> Column:
        return F.transform(ids, lambda x: F.struct(
            x.alias("category_id"), F.lit(click).alias("c"), F.lit(order).alias("o"), F.lit(pay).alias("p")))

    click = F.when(F.col("click_category_id").isNotNull(),
                   F.array(F.col("click_category_id"))).otherwise(F.array().cast("array<bigint>"))
    roles = F.concat(
        tagged(click, 1, 0, 0),
        tagged(F.coalesce(id_items("order_category_ids"), F.array().cast("array<bigint>")), 0, 1, 0),
        tagged(F.coalesce(id_items("pay_category_ids"), F.array().cast("array<bigint>")), 0, 0, 1),
    )
    return (actions.select(*keys, F.inline(roles))
            .groupBy(*keys, "category_id")
            .agg(F.sum("c").cast("bigint").alias("click_count"),
                 F.sum("o").cast("bigint").alias("order_count"),
                 F.sum("p").cast("bigint").alias("pay_count")))


def category_order() -> list[Column]:
    """Clicks, orders, pays (all descending), then category id."""
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


def top_categories(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` categories of a ``category_counts`` table by clicks, orders, pays (descending), then id; ranked 1..k."""
    totals = counts.groupBy("category_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("click_count", "order_count", "pay_count")])
    top = totals.orderBy(*category_order()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*category_order())))


def top_sessions_per_category(counts: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """Per listed category, the ``k`` sessions with most clicks on it (ties by session id).

    ``counts`` holds ``category_counts`` per ``session_id``.
    """
    clicks = (counts.where("click_count > 0").join(categories.select("category_id"), "category_id", "left_semi")
              .select("category_id", "session_id", "click_count"))
    return top_n_per_group(clicks, "category_id",
                           [F.desc("click_count"), F.asc("session_id")], k, rank_col=None)


def detail_rows(actions: DataFrame, sessions: DataFrame, task_id: int) -> DataFrame:
    """Raw actions of the listed sessions tagged with the task, each input row once."""
    ids = sessions.select("session_id").distinct()
    return (actions.join(ids, "session_id", "left_semi")
            .select(F.lit(task_id).cast("bigint").alias("task_id"), *DETAIL_COLUMNS))


def sample_rows_out(sample: DataFrame, task_id: int) -> DataFrame:
    return sample.select(
        F.lit(task_id).cast("bigint").alias("task_id"), "session_id", "start_time",
        joined_text(F.col("search_keywords")).alias("search_keywords"),
        joined_text(F.col("click_category_ids")).alias("click_category_ids"),
    )


# --- jobs over a data folder ------------------------------------------------------------

def _actions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "user_visit_action")


def session_summary(spark: SparkSession, root: str, start_date: str | None = None,
                    end_date: str | None = None) -> DataFrame:
    """Summary of every session with rows in ``[start_date, end_date]`` (open when None)."""
    return summarize_sessions(range_actions(_actions(spark, root), start_date, end_date))


def session_profiles(spark: SparkSession, root: str, start_date: str | None = None,
                     end_date: str | None = None) -> DataFrame:
    """Session summaries with the user's age, profession, city and sex."""
    return attach_profiles(session_summary(spark, root, start_date, end_date),
                           read_table(spark, root, "user_info"))


def session_cohort_filter(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    """Sessions of a task's range that pass its optional cohort tests."""
    p = load_task(spark, root, task_id, TASK_TYPE)
    return cohort_sessions(_actions(spark, root), read_table(spark, root, "user_info"), p)


def session_cohort_actions(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    """In-range actions of a task's kept sessions."""
    p = load_task(spark, root, task_id, TASK_TYPE)
    actions = _actions(spark, root)
    kept = cohort_sessions(actions, read_table(spark, root, "user_info"), p)
    return cohort_actions(actions, kept, p)


def session_length_stats(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    """Shares of a task's kept sessions per visit-length and step-length bucket."""
    return length_stats(session_cohort_filter(spark, root, task_id))


def session_sample_quotas(spark: SparkSession, root: str, task_id: int | None = None,
                          n: int = DEFAULT_SAMPLE_SIZE) -> DataFrame:
    """Kept sessions and sample quota per start date and hour."""
    return sample_quotas(session_cohort_filter(spark, root, task_id), n)


def session_random_extract(spark: SparkSession, root: str, task_id: int | None = None,
                           n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Time-stratified random sample of a task's kept sessions."""
    task_id = load_task(spark, root, task_id, TASK_TYPE).task_id
    kept = session_cohort_filter(spark, root, task_id)
    return sample_rows_out(stratified_sample(kept, sample_quotas(kept, n), seed, most=n), task_id)


def _written(spark: SparkSession, df: DataFrame, out_dir: str | None, table: str, task_id: int) -> DataFrame:
    """Replace the task's rows of ``table`` with ``df`` and return them as read back."""
    path = f"{(out_dir or output_root(spark)).rstrip('/')}/{table}"
    replace_task_rows(df, path, task_id)
    if not path_exists(spark, path):
        return spark.createDataFrame([], df.schema)
    back = spark.read.schema(df.schema).parquet(path).where(F.col("task_id") == task_id)
    return back.select(*df.columns)


def session_sample_details(spark: SparkSession, root: str, task_id: int | None = None,
                           n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED,
                           out_dir: str | None = None) -> DataFrame:
    """In-range actions of the sampled sessions, written to ``session_detail`` for the task."""
    p = load_task(spark, root, task_id, TASK_TYPE)
    task_id = p.task_id
    actions = _actions(spark, root)
    kept = cohort_sessions(actions, read_table(spark, root, "user_info"), p)
    sample = stratified_sample(kept, sample_quotas(kept, n), seed, most=n)
    rows = detail_rows(range_actions(actions, p.start_date, p.end_date), sample, task_id)
    return _written(spark, rows, out_dir, "session_detail", task_id)


def session_sample_details_by_seed(spark: SparkSession, root: str, seeds: Sequence[int] = tuple(range(1, 21)), task_id: int | None = None,
                                   n: int = DEFAULT_SAMPLE_SIZE, out_dir: str | None = None) -> DataFrame:
    """In-range actions of the sessions that each of several seeds draws.

    All draws are made in one pass over the kept sessions and equal those made
    one by one.  The table ``session_draw_counts`` tells for every kept session
    how many seeds drew it, 0 included, to check that the draws are even.
    """
    p = load_task(spark, root, task_id, TASK_TYPE)
    task_id = p.task_id
    actions = _actions(spark, root)
    kept = Materialized(cohort_sessions(actions, read_table(spark, root, "user_info"), p).select("session_id", "start_time"), f"task-{task_id}-kept")
    wanted = F.explode(F.array([F.lit(int(s)) for s in sorted(set(seeds))]).cast("array<bigint>"))
    drawn = Materialized(stratified_sample(kept.df.withColumn("seed", wanted), sample_quotas(kept.df, n), "seed", most=n)
                         .select("seed", "session_id"), f"task-{task_id}-draws")
    counts = kept.df.join(drawn.df.groupBy("session_id").agg(F.count("*").alias("draws")), "session_id", "left")
    _written(spark, counts.select(F.lit(task_id).cast("bigint").alias("task_id"), "session_id", F.coalesce("draws", F.lit(0)).alias("draws")),
             out_dir, "session_draw_counts", task_id)
    kept.release()
    return (range_actions(actions, p.start_date, p.end_date).join(drawn.df, "session_id")
            .select("seed", F.lit(task_id).cast("bigint").alias("task_id"), *DETAIL_COLUMNS))


def top10_category(spark: SparkSession, root: str, task_id: int | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Top ten categories of a task's kept sessions, written to ``top10_category``."""
    task_id = load_task(spark, root, task_id, TASK_TYPE).task_id
    acts = session_cohort_actions(spark, root, task_id)
    top = top_categories(category_counts(acts), 10).select(
        F.lit(task_id).cast("bigint").alias("task_id"), "rank", "category_id",
        "click_count", "order_count", "pay_count")
    return _written(spark, top, out_dir, "top10_category", task_id)


def _session_categories(acts: DataFrame, task_id: int) -> Materialized:
    """The counts both rankings are taken from: one row per kept session and category, written once."""
    return Materialized(category_counts(acts, "session_id"), f"task-{task_id}-categories")


def top10_session(spark: SparkSession, root: str, task_id: int | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """For each top-ten category of a task, its ten most clicking kept sessions (``top10_session``)."""
    task_id = load_task(spark, root, task_id, TASK_TYPE).task_id
    held = _session_categories(session_cohort_actions(spark, root, task_id), task_id)
    try:
        top = top_sessions_per_category(held.df, top_categories(held.df, 10), 10)
        rows = top.select(F.lit(task_id).cast("bigint").alias("task_id"), "category_id", "session_id", "click_count")
        return _written(spark, rows, out_dir, "top10_session", task_id)
    finally:
        held.release()


def top_session_details(spark: SparkSession, root: str, task_id: int | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """In-range actions of a task's top sessions, each action once, written apart from the sample's details."""
    p = load_task(spark, root, task_id, TASK_TYPE)
    task_id = p.task_id
    held = _session_categories(session_cohort_actions(spark, root, task_id), task_id)
    try:
        top = top_sessions_per_category(held.df, top_categories(held.df, 10), 10)
        acts = range_actions(_actions(spark, root), p.start_date, p.end_date)
        return _written(spark, detail_rows(acts, top, task_id), out_dir, "top10_session_detail", task_id)
    finally:
        held.release()


OUTPUT_TABLES = ["session_aggr_stat", "session_random_extract", "session_detail",
                 "top10_category", "top10_session", "top10_session_detail"]


def session_analysis_task(spark: SparkSession, root: str, task_id: int | None = None,
                          out_dir: str | None = None, n: int = DEFAULT_SAMPLE_SIZE,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Run one session-analysis task end to end and return its ``session_aggr_stat`` row.

    Writes six tables under ``out_dir`` (default: the warehouse), each
    partitioned by ``task_id`` so a rerun replaces exactly that task's rows.
    The kept sessions and their counts per category feed several outputs, so
    both small tables are written once to the shared checkpoint folder (which
    also cuts their lineage) and removed when the task is done.  Details are
    read from the log for the sessions chosen, never copied for all.
    """
    p = load_task(spark, root, task_id, TASK_TYPE)
    task_id = p.task_id
    out = (out_dir or output_root(spark)).rstrip("/")
    actions = range_actions(_actions(spark, root), p.start_date, p.end_date)
    kept_m = Materialized(cohort_sessions(actions, read_table(spark, root, "user_info"), p),
                          f"task-{task_id}-sessions")
    kept = kept_m.df
    counts_m = _session_categories(cohort_actions(actions, kept, p), task_id)
    try:
        tag = F.lit(task_id).cast("bigint").alias("task_id")
        stat = length_stats(kept).select(tag, "*")
        replace_task_rows(stat, f"{out}/session_aggr_stat", task_id)

        sample = stratified_sample(kept, sample_quotas(kept, n), seed, most=n)
        sample = _written(spark, sample_rows_out(sample, task_id), out, "session_random_extract", task_id)
        replace_task_rows(detail_rows(actions, sample, task_id), f"{out}/session_detail", task_id)

        top = top_categories(counts_m.df, 10)
        top = _written(spark, top.select(tag, "rank", "category_id", "click_count", "order_count", "pay_count"),
                       out, "top10_category", task_id)
        sessions = top_sessions_per_category(counts_m.df, top, 10)
        sessions = _written(spark, sessions.select(tag, "category_id", "session_id", "click_count"),
                            out, "top10_session", task_id)
        replace_task_rows(detail_rows(actions, sessions, task_id), f"{out}/top10_session_detail", task_id)
    finally:
        counts_m.release()
        kept_m.release()
    result = spark.read.parquet(f"{out}/session_aggr_stat").where(F.col("task_id") == task_id)
    return result.select(F.col("task_id").cast("bigint"), *[c for c in result.columns if c != "task_id"])
