"""Stream sources and run folders shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..config import checkpoint_root, use_utc


def stream_table(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table or folder of Parquet files as a streaming source with a declared schema.

    ``path`` may be one Parquet file (read through a file-name filter on its
    folder), a folder that receives new files over time, or a glob.
    """
    use_utc(spark)
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if "*" not in path and _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def run_folder(spark: SparkSession, job: str, run_dir: str | None = None) -> str:
    """Folder holding a streaming job's checkpoint and tables.

    A given ``run_dir`` is used again, so the job resumes where it stopped.
    Without one each run gets a fresh folder under the shared checkpoint root
    and depends on no earlier run.
    """
    return run_dir.rstrip("/") if run_dir else f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"


def run_available(query_writer, checkpoint: str, timeout_s: float | None = None):
    """Start a stream on everything available now, wait for it and return the query."""
    q = (query_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q
