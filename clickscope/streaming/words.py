"""Text streams: word counts per micro-batch and running word counts since the start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sinks import read_batches, summed, write_batch
from ..plans.corpus import text_words
from .common import run_available, run_folder, stream_table

DOCUMENT_SCHEMA = "doc_id bigint, text string"
COUNT_SCHEMA = "word string, count bigint"


def batch_word_counts(docs: DataFrame) -> DataFrame:
    """Word counts of one batch of documents."""
    return (docs.select(F.explode(text_words(F.col("text"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def run_word_stream(spark: SparkSession, source: str, run_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> str:
    """Count the words of each micro-batch of a document stream; no state is kept between batches."""
    folder = run_folder(spark, "word_stream", run_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_word_counts(batch), f"{folder}/word_counts", batch_id)

    docs = stream_table(spark, source, DOCUMENT_SCHEMA, max_files_per_trigger)
    run_available(docs.writeStream.foreachBatch(sink), f"{folder}/checkpoint")
    return folder


def per_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(batch, word, count) for every micro-batch of a run."""
    t = read_batches(spark, f"{folder}/word_counts", COUNT_SCHEMA)
    return t.select(F.col("batch_id").cast("int").alias("batch"), "word", "count")


def running_counts(spark: SparkSession, folder: str, through_batch: int | None = None) -> DataFrame:
    """Word counts over all batches so far (or through ``through_batch``)."""
    counts = read_batches(spark, f"{folder}/word_counts", COUNT_SCHEMA)
    return summed(counts if through_batch is None else counts.where(F.col("batch_id") <= through_batch), ["word"], "count")
