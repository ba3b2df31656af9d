"""Text corpus jobs: word counts and line counts over ``documents.text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table


def text_lines(text: Column) -> Column:
    """Lines of a text split on newline, as a line reader sees them.

    A trailing newline adds no empty line and empty text has no line; a
    carriage return stays part of its line.
    """
    body = F.regexp_replace(text, "\n\\z", "")
    return F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<string>")) \
        .otherwise(F.split(body, "\n", -1))


def text_words(text: Column) -> Column:
    """Tokens of a text split into lines on newline and lines on single spaces; empty tokens dropped."""
    return F.filter(F.split(text, "[\n ]", -1), lambda w: w != "")


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of each word, most frequent first, ties by word."""
    return (docs.select(F.explode(text_words(F.col("text"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("word")))


def count_lines(docs: DataFrame) -> DataFrame:
    """Occurrences of each distinct line, empty lines included."""
    return (docs.select(F.explode(text_lines(F.col("text"))).alias("line"))
            .groupBy("line").agg(F.count(F.lit(1)).alias("occurrences")))


def word_count_file(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over every document, most frequent first."""
    return count_words(read_table(spark, root, "documents").select("text"))


def document_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each distinct line occurs across all documents."""
    return count_lines(read_table(spark, root, "documents").select("text"))
