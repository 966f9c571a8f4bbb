"""Stop a consumer mid-stream and resume it from its checkpoint until the backlog is empty.

The consumer state (kept copies) and its source position are committed
together in the checkpoint, and every micro-batch writes its own sink
folder, so a batch cut short by a stop or a failure is simply run again on
restart: no event is lost and none is counted twice.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kirana.streaming import consumers as C
from kirana.streaming.revenue_table import current_revenue, revenue_events


@dataclass
class ResumeReport:
    """Rows read before the stop and after the restart, and batches run by each run."""
    rows_before_stop: int
    batches_before_stop: int
    rows_after_restart: int
    batches_after_restart: int


def _wait_for_batches(query, batches: int, timeout_s: float) -> None:
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        done = [p for p in query.recentProgress if C.stats_of([p], 0).rows_read > 0]
        if len(done) >= batches or not query.isActive:
            return
        time.sleep(0.2)
    raise TimeoutError(f"consumer did not complete {batches} batch(es) in {timeout_s}s")


def resume_customer_revenue(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                            file_glob: str | None = None, files_per_batch: int = 1,
                            stop_after_batches: int = 1, catch_up_files_per_batch: int | None = None,
                            timeout_s: float = 600.0) -> tuple[DataFrame, ResumeReport]:
    """Run the customer revenue projector, stop it after some batches, then resume to the end.

    The first run reads ``files_per_batch`` files per micro-batch and is
    stopped once ``stop_after_batches`` batches have completed; the second
    run restarts from the same checkpoint with ``availableNow``, reading
    ``catch_up_files_per_batch`` files per batch (all of the backlog at once
    by default), and stops when no backlog is left.  Returns the per-customer view and what each
    run read.
    """
    def stream(files: int | None):
        return C.read_log_stream(spark, source_dir, file_glob, files)

    first = C.start_consumer(revenue_events(stream(files_per_batch)), sink, checkpoint,
                             available_now=False)
    try:
        _wait_for_batches(first, stop_after_batches, timeout_s)
    finally:
        first.stop()
    before = C.stats_of(first.recentProgress, 0)
    second = C.start_consumer(revenue_events(stream(catch_up_files_per_batch)), sink, checkpoint)
    after = C.await_backlog(second)
    report = ResumeReport(before.rows_read, before.batches, after.rows_read, after.batches)
    return current_revenue(spark, sink), report
