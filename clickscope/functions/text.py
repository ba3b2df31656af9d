"""Cleaning of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null or empty text."""
    return F.coalesce(_col(c) == "", F.lit(True))


def trim_commas(c: Column | str) -> Column:
    """Strip one comma from each end of the text."""
    return F.regexp_replace(_col(c), "^,|,$", "")


def pad_two_digits(c: Column | str) -> Column:
    """Left-pad a one-digit number with ``0``; longer text is left as it is."""
    v = _col(c).cast("string")
    return F.when(F.length(v) < 2, F.lpad(v, 2, "0")).otherwise(v)
