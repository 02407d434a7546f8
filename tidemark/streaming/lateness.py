"""Rows that running streams dropped as too late, over all their batches."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import StreamingQueryListener


class LateDrops(StreamingQueryListener):
    """Keeps how many late rows each micro-batch dropped.

    A query itself remembers only its last hundred batches. ``drops`` maps a
    query's id, which stays the same over restarts, to ``{batch: rows}``; batches
    that dropped nothing have no entry. As Spark drops after counting within each
    task, several late mentions of one window and name can be one row.
    """

    def __init__(self) -> None:
        self.drops: dict[str, dict[int, int]] = {}

    def onQueryStarted(self, event) -> None:
        self.drops.setdefault(str(event.id), {})

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        dropped = sum(state.numRowsDroppedByWatermark for state in progress.stateOperators)
        if dropped:
            self.drops.setdefault(str(progress.id), {})[progress.batchId] = dropped

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def watch_late_drops(spark: SparkSession) -> LateDrops:
    """Record late drops of all queries of a session from now on; end it with ``spark.streams.removeListener``."""
    listener = LateDrops()
    spark.streams.addListener(listener)
    return listener
