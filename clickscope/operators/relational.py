"""Relational building blocks shared by the jobs.

Each operator returns a lazy DataFrame, so Catalyst can push filters into the
scan, prune columns and fuse consecutive projections into one codegen stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


# --- filters -----------------------------------------------------------------

def scan_date_range(df: DataFrame, start: str | None, end: str | None, col: str = "date") -> DataFrame:
    """Rows whose ``yyyy-MM-dd`` text lies in ``[start, end]``; a missing bound is open.

    Comparing the stored text keeps the predicate a plain Parquet pushdown
    (and a partition filter when the table is partitioned by date).
    """
    if start is not None:
        df = df.where(F.col(col) >= F.lit(str(start)))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(str(end)))
    return df


def optional_range(c: Column, lo, hi) -> Column | None:
    """Inclusive range test, set only when both bounds are given; null data fails."""
    if lo is None or hi is None:
        return None
    return c.between(F.lit(lo), F.lit(hi))


def optional_any(c: Column, values: Sequence | None, is_array: bool = False) -> Column | None:
    """Any data item equals a wanted item; no values sets no test; empty data fails."""
    if not values:
        return None
    if is_array:
        return F.coalesce(F.arrays_overlap(c, F.array(*[F.lit(v) for v in values])), F.lit(False))
    return c.isin(list(values))


def optional_equal(c: Column, value) -> Column | None:
    """Exact equality, set only when a value is given."""
    return None if value is None else c == F.lit(value)


def all_of(tests: Iterable[Column | None]) -> Column:
    """AND of the set tests; nulls (from null data) fail."""
    out = F.lit(True)
    for t in tests:
        if t is not None:
            out = out & F.coalesce(t, F.lit(False))
    return out


def lookup_values(df: DataFrame, col: str, mapping: Mapping, out: str) -> DataFrame:
    """Map values through a small literal dictionary; a miss is null."""
    kv = []
    for k, v in mapping.items():
        kv += [F.lit(k), F.lit(v)]
    return df.withColumn(out, F.try_element_at(F.create_map(*kv), F.col(col)))


def tag_partitions(df: DataFrame, out: str = "partition_id") -> DataFrame:
    """Attach the index of the partition holding each row."""
    return df.withColumn(out, F.spark_partition_id())


def sample_rows(files: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample, without replacement, of a DataFrame read from files.

    A row is kept by a hash of the seed, its file's name and its place in the
    file, so the same seed gives the same rows however the files are split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return files.where(F.pmod(place, F.lit(1 << 53)) < int(fraction * (1 << 53)))


# --- joins ---------------------------------------------------------------------

def join_left_fill(left: DataFrame, right: DataFrame, on: Sequence[str], defaults: Mapping[str, object]) -> DataFrame:
    """Left outer join whose missing right-hand values take ``defaults``."""
    out = left.join(right, list(on), "left")
    for c, v in defaults.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def join_anti_flagged(rows: DataFrame, blocked: DataFrame, on: Sequence[str], flag: str) -> DataFrame:
    """Drop rows matching an entry whose ``flag`` is true."""
    return rows.join(blocked.where(F.col(flag)).select(*on), list(on), "left_anti")


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_out: str = "left_values", right_out: str = "right_values") -> DataFrame:
    """For each key on either side, both sides' value lists (empty when absent).

    Each side is aggregated before the join, so the full outer join sees one
    row per key and side; null keys meet null keys and null values are kept.
    """
    def values(v: str, out: str) -> Column:
        # wrapping each value in a struct keeps null values in the list
        return F.transform(F.collect_list(F.struct(F.col(v).alias("v"))), lambda s: s["v"]).alias(out)

    lt = left.groupBy(key).agg(values(left_value, left_out))
    rt = right.groupBy(key).agg(values(right_value, right_out))
    j = lt.alias("l").join(rt.alias("r"), F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")), "full")
    return j.select(
        F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key),
        F.coalesce(F.col(left_out), F.array().cast(lt.schema[left_out].dataType)).alias(left_out),
        F.coalesce(F.col(right_out), F.array().cast(rt.schema[right_out].dataType)).alias(right_out),
    )


# --- aggregation ------------------------------------------------------------------

def count_distinct_by_key(df: DataFrame, keys: str | Sequence[str], col: str, out: str = "distinct_count") -> DataFrame:
    """Exact distinct count per key where null is one value of its own.

    Deduplicating (keys, col) first gives a two-stage aggregation that never
    holds a whole group's values in memory, unlike ``collect_set``.
    """
    k = _cols(keys)
    return df.select(*k, col).distinct().groupBy(*k).agg(F.count(F.lit(1)).alias(out))


def observed_counters(df: DataFrame, name: str, counters: Mapping[str, Column]):
    """Attach named totals computed during the next action over ``df``.

    Returns the observed DataFrame and the :class:`Observation` whose ``get``
    holds the totals once an action has run.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    exprs = [c.alias(k) for k, c in counters.items()]
    return df.observe(obs, *exprs), obs


# --- ranking and sorting ------------------------------------------------------------

def top_n_per_group(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column], n: int = 3,
                    rank_col: str | None = "rank") -> DataFrame:
    """At most ``n`` rows per group under ``order``; ties are broken by the order itself.

    ``row_number() <= n`` lets Spark plan a ``WindowGroupLimit`` that trims each
    partition before the window shuffle completes.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    ranked = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    if rank_col:
        return ranked.withColumnRenamed("__rn", rank_col)
    return ranked.drop("__rn")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """First ``k`` rows under a total order (``TakeOrderedAndProject``), ranked 1..k."""
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def previous_in_group(df: DataFrame, key: str | Sequence[str], order: Sequence[Column], col: str, out: str) -> DataFrame:
    """Previous value of ``col`` within the group under ``order``."""
    return df.withColumn(out, F.lag(col).over(Window.partitionBy(*_cols(key)).orderBy(*order)))


def top_values_per_group(df: DataFrame, key: str, value: str, n: int = 3, out: str = "top_values") -> DataFrame:
    """The ``n`` largest values per key as one descending list; no padding.

    The ranking trims each group to ``n`` rows before the list is built, so a
    huge group never becomes a huge array.
    """
    top = top_n_per_group(df.select(key, value), key, [F.col(value).desc()], n, rank_col=None)
    return top.groupBy(key).agg(F.sort_array(F.collect_list(value), asc=False).alias(out))


# --- set operations -------------------------------------------------------------------

def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()
