"""Text sources: logs stored one line per row, delimited files, JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import table_path

#: Declared schema of a line-per-row log table.
LINE_SCHEMA = "line string"


def read_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A log table of text lines, read with its declared one-column schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(root, name))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Delimited text without header or quoting, typed by ``schema``; bad fields are null."""
    return spark.read.csv(path, schema=schema, sep=sep, quote="", header=False, mode="PERMISSIVE")


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred when none is declared."""
    r = spark.read
    if schema:
        r = r.schema(schema)
    return r.json(path)
