"""Incremental jobs on Structured Streaming.

Sources are file streams over landed tables. Progress and operator state live in a checkpoint
folder; sinks are batch-partitioned tables written from ``foreachBatch``, where each micro-batch
overwrites only its own ``batch_id`` partition. A batch replayed after a failure therefore
replaces its earlier partial output, and a restart resumes from the last committed batch, so
no row is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.catalog import SCHEMAS, table_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that Spark reads it with."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


BYTES_PER_TRIGGER = 512 * 1024 ** 2


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name`` under ``base``, with its declared schema.

    A micro-batch takes the files that have landed up to ``BYTES_PER_TRIGGER`` (one file at least), or
    ``max_files_per_trigger`` if given. Each one costs a round over all of the stream's state, so many
    small files should share it.

    A table stored as a folder of part files is streamed from there; a single-file table is
    picked out of its parent folder with a glob filter.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


class BatchTable:
    """A parquet table partitioned by ``batch_id`` that micro-batches write idempotently."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace the partition of ``batch_id`` with ``df``, also by no rows; other batches are left intact."""
        (df.select(*[f.name for f in self.schema.fields if f.name != "batch_id"])
         .write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}"))

    def read(self) -> DataFrame:
        if not is_directory(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def before(self, batch_id: int) -> DataFrame:
        """Rows of batches earlier than ``batch_id``: what a replay of it must not repeat."""
        return self.read().where(F.col("batch_id") < batch_id)


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    Offsets and state are committed to ``checkpoint`` after each batch, so a later call with
    the same folder continues where this one stopped.
    """
    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
