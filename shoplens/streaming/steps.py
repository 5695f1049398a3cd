"""Streams as a chain of batch analyses, one for each micro-batch.

An analysis gets the rows that arrived together with the rows it kept, gives the
results that event time has settled, and says which rows later results need.
All of it is planned like a batch query: busy keys are spread over tasks, and
no row costs a call to a state store.

What is kept, and how far event time has come, is written next to the
checkpoint under the number of the micro-batch.  A batch that is repeated after
a failure starts from the same rows and replaces its own earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import micros, to_micros
from . import runner


@dataclass(frozen=True)
class Analysis:
    """``arrive(rows, since)`` prepares new rows, without those too late at ``since``.
    ``close(rows, since, until)`` gives what is settled when event time moves from
    ``since`` to ``until`` (microseconds), and the rows to keep."""

    arrive: Callable[[DataFrame, int], DataFrame]
    close: Callable[[DataFrame, int, int], tuple[DataFrame, DataFrame]]


def start(
    events: DataFrame,
    analysis: Analysis,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    delay_s: float = 0,
    trigger: str | None = "availableNow",
    unsettled: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Run ``analysis`` over a stream that may be out of order by ``delay_s``; ``write(results, batch_id)`` stores its results.

    ``unsettled(rows, batch_id)`` leaves out rows that results written before ``batch_id`` have answered for good."""
    kept, clock = f"{checkpoint}/kept", f"{checkpoint}/clock"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        since = spark.read.parquet(f"{clock}/batch={batch_id - 1}").first()["until"] if batch_id else 0
        newest = batch.agg(F.max(micros())).first()[0]
        until = since if newest is None else max(since, newest - to_micros(delay_s))
        rows = analysis.arrive(batch, since)
        if batch_id:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{kept}/batch={batch_id - 1}"))
            rows = unsettled(rows, batch_id) if unsettled else rows
        rows = rows.persist()
        try:
            results, keep = analysis.close(rows, since, until)
            write(results, batch_id)
            runner.write_batch(keep, kept, batch_id)
            runner.write_batch(spark.range(1).select(F.lit(until).cast("long").alias("until")), clock, batch_id)
        finally:
            rows.unpersist()

    return runner.to_batches(events, handle, checkpoint, trigger=trigger)


def to_parquet(
    events: DataFrame, analysis: Analysis, path: str, checkpoint: str, delay_s: float = 0, trigger: str | None = "availableNow"
) -> StreamingQuery:
    """``start``, with the results of each micro-batch in a folder of their own under ``path``."""
    return start(events, analysis, lambda results, batch_id: runner.write_batch(results, path, batch_id), checkpoint, delay_s, trigger)
