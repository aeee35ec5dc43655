"""Date window filtering for streams, with buffering of out-of-window rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from revloom.period import DateWindow
from revloom.plans.warehouse import Warehouse
from revloom.session import run_in_parallel
from revloom.sources.scratch import cached
from revloom.sources.tables import Partition, Table, distinct_partitions

Sink = Callable[[DataFrame, set[Partition]], object]


@dataclass(frozen=True)
class WindowBuffer:
    """Passes rows whose ``event_date`` is in the window to ``store``, with their dates, and buffers the rest.

    The checkpoint advances past a file whether or not its rows are used, so rows for future windows are
    persisted in ``waiting``. Delivery to ``store`` is at-least-once.
    """

    window: DateWindow
    waiting: Table
    store: Sink

    def admit(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            batch_days = distinct_partitions(batch_df, "event_date")
            in_window = self.window.covers("event_date")
            ready_days = {day for day in batch_days if day in self.window}
            writes = (
                [lambda: self.store(batch_df.filter(in_window), ready_days)]
                if ready_days
                else []
            )
            if ready_days != batch_days:
                writes.append(lambda: self.waiting.append(batch_df.filter(~in_window)))
            run_in_parallel(self.waiting.spark, *writes)


def open_window_buffer(
    warehouse: Warehouse,
    job_name: str,
    schema: StructType,
    window: DateWindow,
    sink: Sink,
) -> WindowBuffer:
    """Return a job's ``WindowBuffer`` after flushing buffered rows that are now in the window to ``sink``.

    The window only expands: it spans every window the job has been started with, so late rows are still processed.
    """
    window_log = warehouse.markers(f"windows/{job_name}")
    previous_windows = [DateWindow.parse(entry) for entry in window_log.read()[-1:]]
    buffer_table = warehouse.table(
        "control", f"{job_name}_waiting", schema.toNullable().toDDL(), "event_date"
    )
    buffer = WindowBuffer(
        DateWindow.spanning([window, *previous_windows]), buffer_table, sink
    )
    if buffer.window not in previous_windows:
        if ready_days := [
            day
            for day in buffer_table.partitions()
            if day in buffer.window
            and not any(day in prev for prev in previous_windows)
        ]:
            buffer.admit(buffer_table.read(ready_days))
        window_log.add(str(buffer.window))
    return buffer
