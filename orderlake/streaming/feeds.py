"""Streaming sources and sinks.

A source is streamed from its files with Structured Streaming's file source:
files are taken oldest first, so the feed follows file order, and every row
carries its ``_file_order`` like a batch read. Each query keeps its progress
in a checkpoint folder; sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer that replaces or merges idempotently, so a restart
after a stop neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderlake.sources.catalog import FILE_ORDER, drop_index, parquet_file_order, source_path


def source_stream(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
    with_order: bool = True,
) -> DataFrame:
    """Stream the Parquet source ``<root>/<name>.parquet``, file or folder of files.

    The schema is taken from the files present when the stream starts. A
    source stored as a single file is streamed from its folder with a file-name
    filter, since the file source watches folders.
    """
    path = source_path(root, name)
    current = spark.read.parquet(path)
    files = current.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(current.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if single_file:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    else:
        df = reader.parquet(path)
    if with_order:
        df = df.select("*", parquet_file_order().alias(FILE_ORDER))
    return drop_index(df)


def run_until_drained(writer: DataStreamWriter, checkpoint: str) -> int:
    """Process everything available now, then stop; raises if the query fails.

    Started again with the same checkpoint, the query resumes after the last
    committed batch. Returns how many rows were left out as later than the
    stream's watermark, 0 for a stream without one.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    late: dict[int, int] = {}
    ended = False
    while not ended:
        # Spark remembers the progress of the latest batches only, so it is read while the query runs.
        ended = query.awaitTermination(1)
        late.update({p.batchId: sum(o.numRowsDroppedByWatermark for o in p.stateOperators) for p in query.recentProgress})
    return sum(late.values())


def append_to_files(stream: DataFrame, path: str, checkpoint: str) -> int:
    """Append a stream to a Parquet folder with the exactly-once file sink; returns the rows that came too late."""
    return run_until_drained(stream.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint)


def replace_each_batch(
    aggregate: DataFrame,
    path: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Keep a result table equal to a streaming aggregate's complete result.

    Every micro-batch rewrites the table from the aggregate's full result, held
    in the query's state store; replaying a batch after a restart rewrites the
    same table. ``finish`` shapes the result (ordering, top-k) before writing.
    Use it for aggregates with few groups, such as months or categories.
    """

    def write(batch: DataFrame, _batch_id: int) -> None:
        result = finish(batch) if finish else batch
        result.coalesce(1).write.mode("overwrite").parquet(path)

    run_until_drained(aggregate.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``handler`` on every micro-batch of ``stream`` until drained."""
    run_until_drained(stream.writeStream.outputMode("append").foreachBatch(handler), checkpoint)
