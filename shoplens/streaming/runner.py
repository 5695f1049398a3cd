"""Running streaming jobs into durable, restartable outputs.

Every job writes through a checkpoint folder, so a stopped job restarts where
it left off without losing or repeating output:

* ``to_parquet`` uses Spark's file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* ``to_batches`` hands each micro-batch to a function (``foreachBatch``);
  the writers here overwrite a folder named after the batch id, so a batch
  replayed after a failure replaces its own earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(spark: SparkSession, writer: DataStreamWriter, trigger: str | None) -> StreamingQuery:
    """Start a query whose state is kept on disk; the session's own setting stays as it is."""
    once = trigger in (None, "availableNow")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=trigger)
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def to_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    trigger: str | None = "availableNow",
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder (exactly once through the file sink)."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _start(df.sparkSession, writer, trigger)


def to_batches(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: str | None = "availableNow",
    name: str | None = None,
) -> StreamingQuery:
    """Hand every micro-batch to ``handle(batch_df, batch_id)``."""
    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    return _start(df.sparkSession, writer, trigger)


def write_batch(batch: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Idempotent write of one micro-batch into ``<path>/batch=<id>``."""
    writer = batch.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch={batch_id}")


def run(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger to finish."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
