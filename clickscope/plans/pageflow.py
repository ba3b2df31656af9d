"""Single-hop page conversion along a target page flow.

Hops are counted independently (this is not a cohort funnel): a transition
is any pair of adjacent actions in a session, all action kinds included, so a
rate can exceed 1 and a hop listed twice is reported twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import output_root, use_utc
from ..functions.ratios import rounded_ratio
from ..functions.times import parse_action_time
from ..operators.relational import previous_in_group, scan_date_range
from ..operators.sinks import replace_task_rows
from ..sources.tables import read_table
from .params import load_task

#: Page flow used when none is given.
DEFAULT_FLOW = (1, 2, 3, 4, 5)
#: Type of the tasks that the job runs; without a task id it takes the first finished one.
TASK_TYPE = "page"


def hop_table(spark: SparkSession, flow: Sequence[int]) -> DataFrame:
    """One row per hop ``i``: (step, from_page, to_page); empty under two pages."""
    hops = [(i + 1, int(a), int(b)) for i, (a, b) in enumerate(zip(flow, flow[1:]))]
    return spark.createDataFrame(hops, "step int, from_page bigint, to_page bigint")


def adjacent_pages(actions: DataFrame) -> DataFrame:
    """Adjacent (from_page, to_page) pairs within each session.

    Rows without a parsed time or a page are left out first; the rest are
    ordered by time, then page id.  ``lag`` over a window partitioned by
    session keeps each session in one task, never a whole table.
    """
    t = parse_action_time("action_time")
    rows = (actions.select("session_id", "page_id", t.alias("t"))
            .where(F.col("t").isNotNull() & F.col("page_id").isNotNull()))
    paired = previous_in_group(rows, "session_id", [F.col("t"), F.col("page_id")], "page_id", "from_page")
    return (paired.where(F.col("from_page").isNotNull())
            .select("from_page", F.col("page_id").alias("to_page")))


def transition_counts(actions: DataFrame, hops: DataFrame) -> DataFrame:
    """Transitions per hop, zeros included; the hop table is bounded by the flow length."""
    wanted = F.broadcast(hops.select("from_page", "to_page").distinct())
    counts = (adjacent_pages(actions).join(wanted, ["from_page", "to_page"], "inner")
              .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transition_count")))
    return (hops.join(counts, ["from_page", "to_page"], "left")
            .select("step", "from_page", "to_page",
                    F.coalesce("transition_count", F.lit(0)).cast("bigint").alias("transition_count")))


def start_views(actions: DataFrame, first_page: int) -> DataFrame:
    """One row: the flow's first page and the number of actions on it."""
    return actions.agg(F.count_if(F.col("page_id") == F.lit(int(first_page))).cast("bigint").alias("start_views")) \
        .select(F.lit(int(first_page)).cast("bigint").alias("start_page"), "start_views")


def conversion_rates(transitions: DataFrame, starts: DataFrame) -> DataFrame:
    """Hop 1 over start views; each later hop over the previous hop's transitions.

    The start views enter as step 0 of the same small step table, so one
    ``lag`` over the step order gives every denominator.
    """
    base = starts.select(F.lit(0).alias("step"), F.lit(None).cast("bigint").alias("from_page"),
                         F.lit(None).cast("bigint").alias("to_page"),
                         F.col("start_views").alias("transition_count"))
    steps = base.unionByName(transitions)
    den = F.lag("transition_count").over(Window.orderBy("step"))
    return (steps.withColumn("__den", den).where(F.col("step") > 0)
            .select("step", "from_page", "to_page", "transition_count",
                    rounded_ratio("transition_count", "__den").alias("conversion_rate")))


def _actions(spark: SparkSession, root: str, start: str | None, end: str | None) -> DataFrame:
    use_utc(spark)
    return scan_date_range(read_table(spark, root, "user_visit_action"), start, end)


def page_transitions(spark: SparkSession, root: str, start_date: str | None = None,
                     end_date: str | None = None, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Transitions of each hop of ``flow`` in the date range."""
    return transition_counts(_actions(spark, root, start_date, end_date), hop_table(spark, flow))


def page_start_views(spark: SparkSession, root: str, start_date: str | None = None,
                     end_date: str | None = None, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Actions on the first page of ``flow`` in the date range."""
    return start_views(_actions(spark, root, start_date, end_date), flow[0])


def page_conversion_task(spark: SparkSession, root: str, task_id: int | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Run one page-flow task: write and return its conversion rate per hop."""
    p = load_task(spark, root, task_id, TASK_TYPE)
    task_id = p.task_id
    flow = list(p.target_page_flow or [])
    out = f"{(out_dir or output_root(spark)).rstrip('/')}/page_split_conver_rate"
    schema = ("task_id bigint, step int, from_page bigint, to_page bigint, "
              "transition_count bigint, conversion_rate double")
    if len(flow) < 2:
        none = spark.createDataFrame([], schema)
        replace_task_rows(none, out, task_id)  # an earlier run's rows go
        return none
    actions = _actions(spark, root, p.start_date, p.end_date)
    rates = conversion_rates(transition_counts(actions, hop_table(spark, flow)),
                             start_views(actions, flow[0]))
    tagged = rates.select(F.lit(task_id).cast("bigint").alias("task_id"), "*")
    replace_task_rows(tagged, out, task_id)
    back = spark.read.schema(tagged.schema).parquet(out).where(F.col("task_id") == task_id)
    return back.select(*tagged.columns)
