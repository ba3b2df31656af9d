"""JSON fields, rule labels, composed labels and packed ``k=v|k=v`` records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_field(c: Column | str, field: str) -> Column:
    """Top-level field of JSON text as text; null when missing, null or malformed."""
    return F.get_json_object(_col(c), f"$.{field}")


def is_json_object(c: Column | str) -> Column:
    """True for text that is one JSON object and nothing else; single-quoted JSON and trailing text are not."""
    wrapped = F.from_json(F.concat(F.lit("["), _col(c), F.lit(',"end"]')), "array<string>", {"allowSingleQuotes": "false"})
    alone = (F.size(wrapped) == 2) & (F.try_element_at(wrapped, F.lit(2)) == "end")
    return F.coalesce(alone & F.ltrim(_col(c)).startswith("{") & F.json_object_keys(_col(c)).isNotNull(), F.lit(False))


def first_json_field(c: Column | str, field: str) -> Column:
    """First value of a top-level field as text; null when missing, null, or not in a JSON object.

    Unlike :func:`json_field` it does not look past a null value for a later
    occurrence of the field.
    """
    entries = F.map_entries(F.from_json(F.when(is_json_object(c), _col(c)), "map<string,string>"))
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == field), F.lit(1))["value"]


def label_by_rules(
    c: Column | str, rules: Sequence[tuple[Sequence[str], str]], default: str
) -> Column:
    """CASE labelling on exact text: the first rule whose values contain ``c`` wins.

    A null value matches no rule and gets ``default``.
    """
    value = _col(c)
    expr = None
    for values, label in rules:
        cond = value.isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def compose_label(left: Column | str, right: Column | str, sep: str = ":") -> Column:
    """``left + sep + right`` where a null side prints as ``null``."""
    def show(c: Column) -> Column:
        return F.coalesce(_col(c).cast("string"), F.lit("null"))
    return F.concat(show(left), F.lit(sep), show(right))


def unpack_kv_field(c: Column | str, field: str, sep: str = "|") -> Column:
    """Value of ``field`` in a ``k=v<sep>k=v`` record; first match wins.

    Only pairs of a key and a non-empty value count: ``k=``, ``k`` alone and
    ``k=a=b`` are skipped.
    """
    pairs = F.transform(F.split(_col(c), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep),
                        lambda p: F.split(p, "="))
    good = F.filter(pairs, lambda kv: (F.size(kv) == 2) & (kv[0] == F.lit(field)) & (kv[1] != ""))
    return F.try_element_at(F.try_element_at(good, F.lit(1)), F.lit(2))


def update_kv_field(c: Column | str, field: str, value: str, sep: str = "|") -> Column:
    """Replace the value of the first ``field`` pair; keep order; never add a field."""
    splitter = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    parts = F.split(_col(c), splitter)
    keys = F.transform(parts, lambda p: F.substring_index(p, "=", 1))
    first = F.array_position(keys, F.lit(field))
    updated = F.transform(
        parts,
        lambda p, i: F.when((i + 1) == first, F.concat(F.lit(field + "="), F.lit(value))).otherwise(p),
    )
    return F.array_join(updated, sep)


def salt_key(c: Column | str, row_key: Column, n: int) -> Column:
    """Prefix a key with a salt in ``[0, n)`` taken from a hash of the row, and ``_``."""
    return F.concat_ws("_", F.pmod(F.xxhash64(row_key), F.lit(n)).cast("string"), _col(c).cast("string"))


def unsalt_key(c: Column | str) -> Column:
    """Remove a numeric salt prefix added by :func:`salt_key`; keys with ``_`` stay whole."""
    return F.regexp_replace(_col(c), "^[0-9]+_", "")
