"""Helpers for starting, awaiting and monitoring streaming queries."""

import threading
import time
from collections.abc import Callable, Iterable
from datetime import timedelta
from typing import NamedTuple
from urllib.parse import parse_qsl, urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickbars.session import session_defaults
from tickbars.sources.files import FileSystemPath
from tickbars.streaming.event_time import from_stream_time_iso
from tickbars.workspace import scratch_scope

_POLL_SECONDS = 1

# A query copies the session config at startup, so queries must be started one at a time.
_query_start_lock = threading.Lock()

_STREAM_SETTINGS = {
    # Without this, all trades for a symbol are shuffled to one task before sessions are merged.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    bounded: bool,
    output_paths: Iterable[str],
) -> StreamingQuery:
    """Start a streaming query with the given checkpoint location.

    Raise ``ValueError`` if the query is new and any of its ``output_paths`` already contains data.
    Batch IDs start at 0, so the new batches would either be skipped as already committed or
    overwrite those of the previous query.
    """
    if not (FileSystemPath(spark, checkpoint) / "offsets").contents():
        for output_path in output_paths:
            if FileSystemPath(spark, output_path).contents():
                raise ValueError(
                    f"{output_path} holds data that {checkpoint} has no record of"
                )
    writer = writer.option("checkpointLocation", checkpoint)
    with _query_start_lock, session_defaults(spark, _STREAM_SETTINGS):
        return (writer.trigger(availableNow=True) if bounded else writer).start()


def pin_parameters(spark: SparkSession, checkpoint: str, **parameters: object) -> None:
    """Record the parameters that a query's state depends on, and raise if they change on restart.

    Spark would otherwise resume silently and could, for example, mix candle widths in one lake.
    """
    params_dir = FileSystemPath(spark, checkpoint) / "parameters"
    encoded_params = urlencode(parameters)
    for pinned_params in params_dir.names():
        if pinned_params != encoded_params:
            raise ValueError(
                f"{checkpoint} was started with {dict(parse_qsl(pinned_params))}"
            )
    (params_dir / encoded_params).make_folder()


def start_append_stream(
    stream: DataFrame, table: str, checkpoint: str, bounded: bool
) -> StreamingQuery:
    """Start appending a stream to a Parquet table with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", table)
    return start(stream.sparkSession, writer, checkpoint, bounded, [table])


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    bounded: bool,
    output_paths: Iterable[str] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its ID.

    Processing is at-least-once, so a batch may be replayed.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_with_cleanup
    )
    return start(stream.sparkSession, writer, checkpoint, bounded, output_paths)


def await_and_stop_queries(
    *queries: StreamingQuery, time_limit: timedelta | None = None
) -> None:
    """Wait until all queries terminate or ``time_limit`` expires, then stop them.

    If a query fails, the others are stopped and its exception is propagated.
    """
    deadline = (
        None if time_limit is None else time.monotonic() + time_limit.total_seconds()
    )
    running = list(queries)
    try:
        while running and (deadline is None or time.monotonic() < deadline):
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


class ProgressSummary(NamedTuple):
    """Progress metrics for one run of a streaming query.

    ``dropped_as_late`` is Spark's own metric, counted after trades are pre-aggregated per window.
    It only shows whether any trades were dropped; use ``start_late_trades`` to identify them.
    """

    batches: int
    rows_read: int
    dropped_as_late: int
    watermark: str | None


def summarize_progress(query: StreamingQuery) -> ProgressSummary:
    """Aggregate metrics over the progress reports that Spark retains (the last 100 by default)."""
    # Idle queries also report progress, so skip reports in which no batch ran.
    batches = [
        report for report in query.recentProgress if "addBatch" in report.durationMs
    ]
    state_operators = [op for batch in batches for op in batch.stateOperators]
    watermark = batches[-1].eventTime.get("watermark") if batches else None
    return ProgressSummary(
        batches=len(batches),
        rows_read=sum(batch.numInputRows for batch in batches),
        dropped_as_late=sum(op.numRowsDroppedByWatermark for op in state_operators),
        watermark=watermark and from_stream_time_iso(watermark),
    )
