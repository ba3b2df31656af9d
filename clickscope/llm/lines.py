"""Drop boilerplate lines: lines that many different pages of their own site contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import free_name, release, stage

#: A line on more than this share of its site's different pages is boilerplate.
MAX_RATIO = 0.01
#: ... if it is on at least this many pages, so that small sites keep their own text.
MIN_PAGES = 4


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """64-bit hash of a line without white space at its ends."""
    return F.xxhash64(F.regexp_replace(line, r"^\s+|\s+$", ""))


def _blocks(rows: DataFrame) -> DataFrame:
    """(site, page, lines, around): the common lines of each page, alone and in unbroken runs, with a hash of what is next to them."""
    def common(i: Column) -> Column:
        return F.array_contains("common", F.element_at("keys", i))

    def span(a: Column, b: Column) -> Column:
        return F.struct(F.slice("keys", a + 1, b - a - 1).alias("lines"),
                        F.xxhash64(F.element_at("keys", a), F.element_at("keys", b)).alias("around"))

    at = F.sequence(F.lit(1), F.size("keys"))
    marked = rows.select("site", "keys", "common", F.filter(at, common).alias("hits"), F.filter(at, lambda i: ~common(i)).alias("own"))
    between = F.size("own") - 1
    runs = F.zip_with(F.slice("own", F.lit(1), between), F.slice("own", F.lit(2), between), span)
    alone = F.transform("hits", lambda i: span(i - 1, i + 1))
    return (marked.where(F.size("hits") > 0)
            .select("site", F.xxhash64("keys").alias("page"), F.explode(F.concat(runs, alone)).alias("block"))
            .select("site", "page", "block.*").where(F.size("lines") > 0))


def site_boilerplate(pages: DataFrame, host: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    """(site, boilerplate): for each site, the hashes of its boilerplate lines.

    Pages with the same lines count as one page.  A line, or a run of common
    lines, counts as often as it has different neighbours, once a page at most:
    the lines of a text copied with a change here or there mostly keep their
    neighbours, those of a header or footer do not.  A site's array holds at most (distinct
    lines per page) / ``max_ratio`` hashes, however many pages it has.
    """
    site = F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit("")).alias("site")
    blank = _key(F.lit(""))
    filled = F.filter(F.transform(_lines(F.col(text)), _key), lambda key: key != blank)
    rows = stage(pages.select(site, F.concat(F.array(blank), filled, F.array(blank)).alias("keys")).distinct(), "site-lines")
    totals = rows.groupBy("site").agg(F.count("*").alias("pages"))

    def frequent(counted: DataFrame) -> DataFrame:
        return counted.where(F.col("on") >= min_pages).join(totals, "site").where(F.col("on") > F.col("pages") * max_ratio)

    common = stage(frequent(rows.select("site", F.explode(F.array_distinct("keys")).alias("key")).where(F.col("key") != blank)
                            .groupBy("site", "key").agg(F.count("*").alias("on")))
                   .groupBy("site").agg(F.collect_list("key").alias("common")), "site-common-lines")
    blocks = (_blocks(rows.join(common, "site")).groupBy("site", "page", "lines").agg(F.min("around").alias("around"))
              .groupBy("site", "lines").agg(F.count_distinct("around").alias("on")))
    found = stage(frequent(blocks).select("site", F.explode("lines").alias("key"))
                  .groupBy("site").agg(F.collect_set("key").alias("boilerplate")), "site-boilerplate")
    release(rows, common)
    return found


def drop_site_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO,
                          min_pages: int = MIN_PAGES, removed: str | None = None) -> DataFrame:
    """``pages`` with the boilerplate lines taken out of ``text``; every row stays, in the same columns.

    Empty lines are never boilerplate.  Pages without a host form one site.  A
    null text stays null; a text of nothing but boilerplate becomes empty.
    ``removed`` names an extra column for the number of lines taken out.
    """
    found = site_boilerplate(pages, host, text, max_ratio, min_pages)
    site, boiler = free_name(pages, "site"), free_name(pages, "boilerplate")
    found = found.select(F.col("site").alias(site), F.col("boilerplate").alias(boiler))
    keyed = pages.withColumn(site, F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit("")))
    kept = F.filter(_lines(F.col(text)), lambda line: ~F.array_contains(F.col(boiler), _key(line)))
    clean = F.when(F.col(text).isNull() | F.col(boiler).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    joined = keyed.join(found, site, "left")
    columns = [clean.alias(c) if c.lower() == text.lower() else F.col(c) for c in pages.columns]
    if removed:
        gone = F.when(F.col(boiler).isNull(), 0).otherwise(F.size(_lines(F.col(text))) - F.size(kept))
        columns.append(gone.cast("long").alias(removed))
    return joined.select(columns)


def site_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The corpus documents without their sites' boilerplate lines: doc_id, source, text, n_removed."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return drop_site_boilerplate(docs, removed="n_removed")
