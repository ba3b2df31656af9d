"""Jobs over the raw action log: typing and quarantine, de-duplication, sampling,
partitioned storage, per-session page lists, per-user activity and skew-safe joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import output_root, use_utc
from ..functions.lists import id_items, id_items_flagged
from ..functions.times import parse_action_time, parse_date
from ..operators.relational import (
    distinct_rows, sample_rows, scan_date_range, top_values_per_group,
)
from ..operators.skew import aggregate_salted, join_hot_keys
from ..sources.tables import ACTION_COLUMNS, read_table
from .sessions import summarize_sessions

#: Declared schema of the raw action log.
ACTION_SCHEMA = (
    "date string, user_id bigint, session_id string, page_id bigint, action_time string, "
    "search_keyword string, click_category_id bigint, click_product_id bigint, "
    "order_category_ids string, order_product_ids string, pay_category_ids string, "
    "pay_product_ids string, city_id bigint"
)
LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]
CLEAN_COLUMNS = ACTION_COLUMNS + ["list_flagged"]


def _actions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "user_visit_action")


def type_actions(actions: DataFrame) -> DataFrame:
    """Typed action rows plus ``__reason`` (null for readable rows).

    A row is unreadable when its date is not ``yyyy-MM-dd`` or its action time
    is not ``yyyy-MM-dd H:mm:ss``.  Id lists become arrays of trimmed integer
    items; a non-integer item is dropped and sets ``list_flagged``.
    """
    d, t = parse_date("date"), parse_action_time("action_time")
    reason = (F.when(d.isNull(), F.lit("unreadable date"))
              .when(t.isNull(), F.lit("unreadable action_time")))
    empty = F.array().cast("array<bigint>")
    typed = {c: F.coalesce(id_items(c), empty) for c in LIST_COLUMNS}
    flagged = F.lit(False)
    for c in LIST_COLUMNS:
        flagged = flagged | F.coalesce(id_items_flagged(c), F.lit(False))
    return actions.select(
        "*", d.alias("__date"), t.alias("__time"),
        *[v.alias(f"__{c}") for c, v in typed.items()],
        flagged.alias("list_flagged"), reason.alias("__reason"),
    )


def clean_rows(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("__reason").isNull()).select(
        F.col("__date").alias("date"), "user_id", "session_id", "page_id",
        F.col("__time").alias("action_time"), "search_keyword", "click_category_id",
        "click_product_id", *[F.col(f"__{c}").alias(c) for c in LIST_COLUMNS], "city_id", "list_flagged")


def quarantine_rows(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("__reason").isNotNull()).select(*ACTION_COLUMNS, F.col("__reason").alias("reason"))


def clean_user_visit_action(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Type the raw action log, write it partitioned by date and quarantine unreadable rows.

    Returns the typed rows read back from the partitioned store.  The
    quarantine keeps raw values and a reason, so typed plus quarantined rows
    equal the input.
    """
    out = (out_dir or output_root(spark)).rstrip("/")
    typed = type_actions(_actions(spark, root))
    clean = clean_rows(typed)
    clean.write.mode("overwrite").partitionBy("date").parquet(f"{out}/user_visit_action_typed")
    quarantine_rows(typed).write.mode("overwrite").parquet(f"{out}/user_visit_action_quarantine")
    # A log without a readable row leaves an empty folder, so the columns are declared, not inferred.
    return spark.read.schema(clean.schema).parquet(f"{out}/user_visit_action_typed").select(*CLEAN_COLUMNS)


def distinct_actions(spark: SparkSession, root: str) -> DataFrame:
    """Raw action rows without repeats (null equals null), values unchanged."""
    return distinct_rows(_actions(spark, root).select(*ACTION_COLUMNS))


def action_bernoulli_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each action row kept independently with probability ``fraction``."""
    return sample_rows(_actions(spark, root), fraction, seed).select(*ACTION_COLUMNS)


def actions_partitioned_store(spark: SparkSession, root: str, start_date: str = "2024-03-10",
                              end_date: str = "2024-03-12", out_dir: str | None = None) -> DataFrame:
    """Store the action log as Parquet with one folder per date, then read a date range back.

    Reading with the declared schema keeps ``date`` as text, and the range
    predicate on the partition column prunes every other folder.
    """
    path = f"{(out_dir or output_root(spark)).rstrip('/')}/user_visit_action_by_date"
    _actions(spark, root).select(*ACTION_COLUMNS).write.mode("overwrite").partitionBy("date").parquet(path)
    back = spark.read.schema(ACTION_SCHEMA).parquet(path)
    return scan_date_range(back, start_date, end_date).select(*ACTION_COLUMNS)


def session_page_lists(spark: SparkSession, root: str, start_date: str | None = None,
                       end_date: str | None = None) -> DataFrame:
    """Pages each session touched, ascending, duplicates kept, nulls dropped."""
    a = scan_date_range(_actions(spark, root), start_date, end_date)
    return a.groupBy("session_id").agg(F.array_sort(F.collect_list("page_id")).alias("pages"))


def user_top3_session_steps(spark: SparkSession, root: str, start_date: str | None = None,
                            end_date: str | None = None) -> DataFrame:
    """Step counts of each user's three longest sessions, descending."""
    s = summarize_sessions(scan_date_range(_actions(spark, root), start_date, end_date))
    s = s.where(F.col("user_id").isNotNull())
    return top_values_per_group(s, "user_id", "step_length", 3, out="top_steps")


def active_users_having(spark: SparkSession, root: str, start_date: str | None = None,
                        end_date: str | None = None, min_sessions: int = 10) -> DataFrame:
    """Users with at least ``min_sessions`` sessions, with session and action counts.

    Counting per (user, session) first splits a heavy account over its
    sessions before the per-user merge.
    """
    a = scan_date_range(_actions(spark, root), start_date, end_date).where(F.col("user_id").isNotNull())
    per_session = a.groupBy("user_id", "session_id").agg(F.count(F.lit(1)).alias("n"))
    users = per_session.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("session_count"), F.sum("n").cast("bigint").alias("action_count"))
    return users.where(F.col("session_count") >= min_sessions)


def actions_users_skew_join(spark: SparkSession, root: str, n_hot: int = 3, salts: int = 32) -> DataFrame:
    """Actions joined to user profiles with the hottest accounts salted; equals the plain join."""
    acts = _actions(spark, root).select("session_id", "action_time", "page_id", "user_id")
    users = read_table(spark, root, "user_info").select("user_id", "username", "age", "professional", "city", "sex")
    j = join_hot_keys(acts, users, "user_id", n_hot=n_hot, salts=salts)
    return j.select("session_id", "action_time", "page_id", "user_id", "username", "age",
                    "professional", "city", "sex")


def actions_products_salted_join(spark: SparkSession, root: str, n_hot: int = 20, salts: int = 16) -> DataFrame:
    """Product clicks joined to the catalogue with the hottest products salted; equals the plain join."""
    clicks = (_actions(spark, root).where(F.col("click_product_id").isNotNull())
              .select("session_id", "action_time", F.col("click_product_id").alias("product_id")))
    products = read_table(spark, root, "product_info").select("product_id", "product_name", "extend_info")
    j = join_hot_keys(clicks, products, "product_id", n_hot=n_hot, salts=salts)
    return j.select("session_id", "action_time", F.col("product_id").alias("click_product_id"),
                    "product_name", "extend_info")


def actions_per_user_salted(spark: SparkSession, root: str, salts: int = 16) -> DataFrame:
    """Actions and distinct sessions per user (null its own group), merged from salted partials.

    The salt is a hash of the session id, so every session falls in exactly
    one salt and the per-salt distinct counts add up exactly.
    """
    a = _actions(spark, root).select("user_id", "session_id")
    salt = F.pmod(F.xxhash64("session_id"), F.lit(salts))
    return aggregate_salted(
        a, ["user_id"], salt,
        partial={"n": F.count(F.lit(1)), "s": F.count_distinct("session_id")},
        merge={"action_count": F.sum("n").cast("bigint"), "session_count": F.sum("s").cast("bigint")},
    )
