"""Exact count ratios rounded half up to two decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half up to hundredths, null when ``den`` is 0 or null.

    Integer arithmetic, ``(200*num + den) div (2*den) / 100``, avoids the
    binary error that makes ``3/200`` round down through a double.
    """
    n, d = _col(num).cast("bigint"), _col(den).cast("bigint")
    return F.when(d != 0, ((F.lit(200) * n + d) / (F.lit(2) * d)).cast("bigint") / F.lit(100.0))
