"""Structured Streaming plumbing: table streams, idempotent sinks, restarts.

A stateful streaming query (deduplication, aggregation) keeps its state in
the checkpoint folder and emits, per micro-batch, the rows whose value
changed (``update`` mode).  :func:`changelog_sink` writes each micro-batch
to its own ``batch=<id>`` folder with ``overwrite``, so a batch that Spark
replays after a failure replaces its own earlier attempt and is never
counted twice.  :func:`latest` reads the stored table back as the newest row
per key.  Restarting a query with the same checkpoint and output folders
resumes where it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestone.session import path_exists


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of its Parquet files.

    The table may be a folder of files (new files are picked up as they
    arrive) or a single file.  A single file is addressed by a one-file glob,
    because the file source needs a folder or a pattern as its path.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def changelog_sink(path: str, after: Callable[[DataFrame, int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch=<id>``.

    ``after`` gets the written rows, so the batch's state is computed once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        written = f"{path}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(written)
        if after is not None:
            after(batch.sparkSession.read.parquet(written), batch_id)

    return write


def latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key across all committed micro-batches of a changelog."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = F.max_by(F.struct(*values), F.col("batch")).alias("_v")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(
    df: DataFrame,
    checkpoint: str,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "update",
    sink_path: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Run a streaming query over everything available now, then stop.

    Uses ``trigger(availableNow=True)``: all data present at start is
    processed in one or more micro-batches and the query ends; a later call
    with the same checkpoint processes only what arrived since.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
