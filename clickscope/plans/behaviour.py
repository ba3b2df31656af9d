"""User behaviour over time: retention, purchase funnels, site visits and billable ad clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import use_utc
from ..functions.lists import id_items
from ..functions.ratios import rounded_ratio
from ..functions.times import parse_action_time
from ..sources.tables import read_table
from ..streaming.ad_clicks import DEFAULT_THRESHOLD, parse_ad_lines

DAY_MS = 86_400_000


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Users grouped by their first active day, with how many are active on each later day.

    Rows without a user or a readable time are left out.  A user's set of days
    is built map-side and is never longer than the calendar.
    """
    use_utc(spark)
    actions = read_table(spark, root, "user_visit_action").select("user_id", F.to_date(parse_action_time("action_time")).alias("day"))
    users = actions.where("user_id is not null and day is not null").groupBy("user_id").agg(F.collect_set("day").alias("days"))
    active = (users.select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
              .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    first_day = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return active.withColumn("cohort_users", first_day).select(
        "cohort_date", "day_number", "cohort_users", "active_users",
        rounded_ratio("active_users", "cohort_users").alias("retention_rate"))


def category_purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per category: sessions that clicked it, then ordered it, then paid for it.

    An order counts from the session's first click of the category on, a
    payment from the first such order on; the same second counts as after.
    """
    use_utc(spark)
    step = lambda name, ids: F.transform(ids, lambda c: F.struct(F.lit(name).alias("step"), c.alias("category_id")))
    none = F.array().cast("array<bigint>")
    actions = (read_table(spark, root, "user_visit_action").withColumn("at", parse_action_time("action_time")).where("at is not null")
               .select("session_id", "at", F.explode(F.concat(
                   step("click", F.array("click_category_id")),
                   step("order", F.coalesce(id_items("order_category_ids"), none)),
                   step("pay", F.coalesce(id_items("pay_category_ids"), none)))).alias("e"))
               .select("session_id", "at", "e.*").where("category_id is not null"))
    times = lambda name: F.when(F.col("step") == name, F.col("at"))
    sessions = (actions.groupBy("session_id", "category_id")
                .agg(F.min(times("click")).alias("clicked"), F.collect_set(times("order")).alias("orders"), F.max(times("pay")).alias("paid"))
                .where("clicked is not null")
                .withColumn("ordered", F.array_min(F.filter("orders", lambda t: t >= F.col("clicked")))))
    counts = sessions.groupBy("category_id").agg(
        F.count("clicked").alias("clicked_sessions"), F.count("ordered").alias("ordered_sessions"),
        F.count_if(F.col("paid") >= F.col("ordered")).alias("paid_sessions"))
    return counts.select("*", rounded_ratio("ordered_sessions", "clicked_sessions").alias("order_rate"),
                         rounded_ratio("paid_sessions", "ordered_sessions").alias("pay_rate"))


def site_visits(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Signed-in views split into visits wherever a user pauses for more than ``gap_minutes``.

    Views are sorted within each user's day, so a very active account is spread
    over many tasks.  What a day needs from earlier ones, the last view and the
    start of the visit then under way, comes from a table of one row per day.
    """
    views = (read_table(spark, root, "news_access").where("action = 'view' and userid is not null")
             .groupBy("userid", F.col("ts_ms").alias("at"))
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("pageid")).alias("first"), F.max(F.struct("pageid")).alias("last"))
             .withColumn("day", F.floor(F.col("at") / DAY_MS)))
    in_day, days = Window.partitionBy("userid", "day").orderBy("at"), Window.partitionBy("userid").orderBy("day")
    before = views.groupBy("userid", "day").agg(F.max("at").alias("end")).select("userid", "day", F.lag("end").over(days).alias("before"))
    previous = F.coalesce(F.lag("at").over(in_day), F.col("before"))
    starts = (views.join(before, ["userid", "day"]).withColumn("previous", previous)
              .withColumn("start", F.when(F.col("previous").isNull() | (F.col("at") - F.col("previous") > gap_minutes * 60_000), F.col("at"))))
    running = (starts.groupBy("userid", "day").agg(F.max("start").alias("start"))
               .select("userid", "day", F.max("start").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("running")))
    visits = starts.join(running, ["userid", "day"]).withColumn("start_ms", F.coalesce(F.max("start").over(in_day), F.col("running")))
    return visits.groupBy("userid", "start_ms").agg(
        F.max("at").alias("end_ms"), F.sum("n").alias("page_views"),
        F.min_by("first", "at")["pageid"].alias("entry_page"), F.max_by("last", "at")["pageid"].alias("exit_page"),
    ).select("userid", "start_ms", "end_ms", "page_views", "entry_page", "exit_page")


def ad_click_settlement(spark: SparkSession, root: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per date and ad: logged lines, redelivered ones, clicks of fraudulent users and billable clicks.

    Equal lines are one click.  A user with ``threshold`` clicks on one ad in one
    day is fraudulent, and so are all clicks of that user.
    """
    use_utc(spark)
    lines = parse_ad_lines(read_table(spark, root, "ad_click_log")).where("good")
    clicks = (lines.groupBy("line", "date", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("lines"))
              .groupBy("date", "user_id", "ad_id").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("clicks")))
    frauds = (clicks.where((F.col("clicks") >= threshold) & F.col("user_id").isNotNull() & F.col("ad_id").isNotNull())
              .select("user_id", F.lit(True).alias("fraud")).distinct())
    fraud = F.sum(F.when(F.col("fraud"), F.col("clicks")).otherwise(0))
    return clicks.join(frauds, "user_id", "left").groupBy("date", "ad_id").agg(
        F.sum("lines").alias("logged_lines"), (F.sum("lines") - F.sum("clicks")).alias("redelivered_lines"),
        fraud.alias("fraud_clicks"), (F.sum("clicks") - fraud).alias("billable_clicks"))
