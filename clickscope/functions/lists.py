"""Comma-separated id and text lists as typed arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_items(c: Column | str, sep: str = ",") -> Column:
    """Split on ``sep``, trim items, drop empty ones; order and duplicates kept.

    Null text gives null; callers decide whether that means an empty list.
    """
    return F.filter(
        F.transform(F.split(_col(c), sep), lambda x: F.trim(x)), lambda x: x != ""
    )


def id_items(c: Column | str, sep: str = ",") -> Column:
    """Like :func:`text_items`, items cast to bigint; non-integer items are dropped."""
    return F.filter(
        F.transform(text_items(c, sep), lambda x: x.try_cast("bigint")),
        lambda x: x.isNotNull(),
    )


def id_items_flagged(c: Column | str, sep: str = ",") -> Column:
    """True when some non-empty item of the list is not an integer."""
    return F.exists(text_items(c, sep), lambda x: x.try_cast("bigint").isNull())


def words(c: Column | str, sep: str = " ") -> Column:
    """Tokens of a text split on one separator, empty tokens dropped."""
    return F.filter(F.split(_col(c), sep), lambda x: x != "")


def joined_text(arr: Column, sep: str = ",") -> Column:
    """Array items as text joined by ``sep`` in array order; an empty array gives empty text."""
    return F.coalesce(F.array_join(arr.cast("array<string>"), sep), F.lit(""))
