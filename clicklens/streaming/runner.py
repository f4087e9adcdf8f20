"""Running a streaming plan over bounded input to its end.

A run has its own folder: ``checkpoint/`` for offsets and state, ``marker/``
for the closing marker source, and whatever sinks the plan writes. The plan
is first run with an available-now trigger over the data; when the run is
to be closed, the marker is then written and the same checkpoint runs once
more, which moves the watermark past every window and emits them. A run that
will be resumed later is left open (no marker).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clicklens.streaming.sources import write_marker


def late_rows(progress: list) -> int:
    """Rows that the given progress reports say were dropped behind the watermark."""
    return sum(op["numRowsDroppedByWatermark"] for p in progress for op in p["stateOperators"])


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_seconds: int | None = None, drop_late: bool = False) -> None:
    """Process everything available now from the checkpoint's position, then stop.

    Unless ``drop_late``, rows that came too late for the watermark are an error.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        finished = q.awaitTermination(timeout_seconds) if timeout_seconds else q.awaitTermination()
        if finished is False:
            raise TimeoutError(f"stream did not finish within {timeout_seconds} s")
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    if not drop_late and (n := late_rows(q.recentProgress)):
        raise RuntimeError(f"{n} rows came after the watermark and were dropped; use a longer delay")


def run_bounded(
    spark: SparkSession,
    make_writer: Callable[[], DataStreamWriter],
    run_dir: str,
    marker_schema=None,
    marker_values: dict | None = None,
    close: bool = True,
    drop_late: bool = False,
) -> None:
    """Run ``make_writer()`` over the available input; close every window when ``close``."""
    checkpoint = f"{run_dir}/checkpoint"
    run_available(make_writer(), checkpoint, drop_late=drop_late)
    if close and marker_schema is not None:
        write_marker(spark, f"{run_dir}/marker", marker_schema, marker_values or {})
        run_available(make_writer(), checkpoint, drop_late=drop_late)


def idempotent_batch_writer(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that writes each micro-batch into its own ``batch_id`` partition.

    A batch that is run again after a restart overwrites its own partition, so
    nothing is lost or repeated.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch_id={batch_id}"
        w = batch.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(target)

    return write
