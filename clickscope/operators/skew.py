"""Joins and aggregations that stay balanced when a few keys hold most rows.

All variants return exactly what the plain operator returns; they only change
how rows are spread over tasks.  Salts come from a hash of the row's own
values, so a recomputed task (after a lost executor) reproduces its output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_salt(df: DataFrame, salts: int, cols: Sequence[str] | None = None) -> Column:
    """Deterministic salt in ``[0, salts)`` from a hash of the row's values."""
    use = list(cols) if cols else df.columns
    return F.pmod(F.xxhash64(*[F.col(c) for c in use]), F.lit(salts)).cast("int")


def join_broadcast(fact: DataFrame, dim: DataFrame, on: Sequence[str] | str,
                   how: str = "inner", max_rows: int = 1_000_000) -> DataFrame:
    """Map-side join when ``dim`` is proven small, else an ordinary shuffled join.

    The row count is measured (a metadata-cheap count for a Parquet dimension)
    and compared with ``max_rows`` before the hint is added, so a dimension
    that grows with the data never floods the executors' memory.
    """
    small = dim.count() <= max_rows
    return fact.join(F.broadcast(dim) if small else dim, on, how)


def join_salted(fact: DataFrame, dim: DataFrame, key: str, salts: int = 10,
                salt_cols: Sequence[str] | None = None) -> DataFrame:
    """Inner join with facts spread over ``salts`` buckets and the dimension replicated.

    Every fact row meets each matching dimension row exactly once, so the
    result equals ``fact.join(dim, key)``; a hot key is split ``salts`` ways.
    """
    f = fact.withColumn("__salt", row_salt(fact, salts, salt_cols))
    d = dim.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return f.join(d, [key, "__salt"], "inner").drop("__salt")


def hot_keys(fact: DataFrame, key: str, n_hot: int = 1, fraction: float = 0.01, seed: int = 7) -> list:
    """The ``n_hot`` most frequent non-null keys in a sample of the facts.

    A key holding a large share of the rows shows up in a 1% sample of the
    key column; only ``n_hot`` values reach the driver.  Which keys are
    chosen never changes a join's result, only how its work is spread.
    """
    rows = (fact.select(key).where(F.col(key).isNotNull())
            .sample(False, fraction, seed)
            .groupBy(key).count()
            .orderBy(F.desc("count"), F.asc(key)).limit(n_hot).collect())
    return [r[0] for r in rows]


def join_hot_keys(fact: DataFrame, dim: DataFrame, key: str, n_hot: int = 1, salts: int = 100,
                  fraction: float = 0.01, seed: int = 7, keys: list | None = None) -> DataFrame:
    """Inner join that spreads only the hottest keys over ``salts`` tasks.

    Hot keys are found in a sample (or given).  In one pass, facts of a hot
    key get a salt from a hash of the row and the dimension rows of hot keys
    are replicated once per salt; every other row keeps salt 0.  One
    shuffled join on (key, salt) then gives exactly the plain join's rows,
    with each hot key split ``salts`` ways and no second scan of the facts.
    """
    hot = keys if keys is not None else hot_keys(fact, key, n_hot, fraction, seed)
    if not hot:
        return fact.join(dim, key, "inner")
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    f = fact.withColumn("__salt", F.when(is_hot, row_salt(fact, salts)).otherwise(F.lit(0)))
    replicas = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    d = dim.withColumn("__salt", F.explode(replicas))
    return f.join(d, [key, "__salt"], "inner").drop("__salt")


def aggregate_salted(df: DataFrame, keys: Sequence[str], salt: Column, partial: Mapping[str, Column],
                     merge: Mapping[str, Column]) -> DataFrame:
    """Two-phase aggregation: by ``keys`` and ``salt``, then by ``keys``.

    ``partial`` names the per-salt aggregates; ``merge`` combines them (for
    example ``sum`` of counts).  A distinct count stays exact when the salt is
    a hash of the counted column, since each value then lives in one salt.
    """
    first = df.withColumn("__salt", salt).groupBy(*keys, "__salt").agg(
        *[c.alias(k) for k, c in partial.items()])
    return first.groupBy(*keys).agg(*[c.alias(k) for k, c in merge.items()])
