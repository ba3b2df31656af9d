"""Session-level settings the jobs rely on, and where they keep their outputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Time zone every job computes in; dates and minutes are UTC by definition.
JOB_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so parsed times and date keys are zone-free."""
    if spark.conf.get("spark.sql.session.timeZone", None) != JOB_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", JOB_TIME_ZONE)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: ``spark.checkpoint.dir`` as the cluster names it.

    Streaming checkpoints and lineage cuts live under it, so they survive the
    loss of any executor.  The path keeps its scheme (``hdfs:``, ``s3a:``, ``file:``).
    A session on one machine may leave it unset and then uses its warehouse; on
    a cluster there is no safe default, so the job stops with a clear message.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.split("[")[0] == "local":
        return f"{output_root(spark)}/_checkpoints"
    raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def output_root(spark: SparkSession) -> str:
    """Folder that holds the jobs' result tables: the session's warehouse, with its scheme."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


class Materialized:
    """A DataFrame written once to the shared checkpoint folder and read back.

    Several outputs of one job can then read the same rows without
    recomputing them, and without depending on cached blocks that a lost
    executor would take with it.  ``release`` removes the folder this object
    wrote, and nothing else.
    """

    def __init__(self, df, name: str):
        import uuid

        spark = df.sparkSession
        self._spark = spark
        self.path = f"{checkpoint_root(spark)}/materialized/{name}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(self.path)
        self.df = spark.read.parquet(self.path)

    def release(self) -> None:
        jvm = self._spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        p.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
