"""Writers whose repetition changes nothing.

A stream writes the rows of each micro-batch to their own partition of a
Parquet table, ``batch_id=<id>``.  A batch that is delivered twice overwrites
its partition with the same rows.  Batch jobs replace their task's partition
the same way.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store ``df`` as the rows that micro-batch ``batch_id`` adds to the table at ``path``.

    The rows go straight to the batch's partition; if Spark dealt them out by
    a partition column, it would sort all of them first.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all micro-batches, with their ``batch_id``; none if nothing was written yet."""
    full = StructType.fromDDL(f"{schema}, batch_id bigint")
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def summed(batches: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Totals of ``value`` per key over what each batch added."""
    return batches.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def replace_task_rows(df: DataFrame, path: str, task_id: int) -> None:
    """Replace one task's rows of the task-partitioned table at ``path`` with ``df``.

    The table is registered in the catalog over ``path`` (partitioned by
    ``task_id``) and written with ``INSERT OVERWRITE ... PARTITION (task_id = n)``,
    so the task's earlier rows are replaced even when the new result is
    empty, and other tasks' partitions are untouched.
    """
    spark = df.sparkSession
    name = "task_rows_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    cols = [f for f in df.schema.fields if f.name != "task_id"]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}, task_id BIGINT) USING parquet "
              f"PARTITIONED BY (task_id) LOCATION '{path}'")
    view = f"{name}_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    try:
        select = ", ".join(f"`{f.name}`" for f in cols)
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (task_id = {int(task_id)}) SELECT {select} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def sink_jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     batch_size: int = 1000) -> None:
    """Append rows to a database table in batched inserts from every partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)
