"""Writing counts into the day-partitioned history, in batch and as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators.history import HISTORY_KEY, decode_counts, index_counts
from tidemark.streaming.locations import shared_folder
from tidemark.streaming.logs import file_log_stream

HISTORY_COLUMNS = ("window_start", "window_end", "entity", "entity_type", "count", "trigger_at", "indexed_ts", "day")


def append_history(docs: DataFrame, path: str) -> None:
    """Append documents to a history folder partitioned by ``day``.

    Appending is plain: the same rows written twice are stored twice, and
    days not in the batch are never touched.
    """
    docs.write.mode("append").partitionBy("day").parquet(path)


def start_count_indexing(
    spark: SparkSession,
    count_log: str,
    history_path: str,
    checkpoint: str,
    console: bool = True,
    available_now: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Consume the count log from the earliest record into the day-partitioned history.

    The history is written by a file sink partitioned by ``day``: each
    micro-batch is committed exactly once through the sink's log, and
    readers of the folder only see committed batches. A second query, with
    its own checkpoint, sets undecodable records aside in a ``rejects``
    folder next to the history and, for operators, prints every indexed row
    to the console, one partition at a time. Returns both queries.
    """
    log = file_log_stream(spark, count_log)
    indexed = index_counts(decode_counts(log)).select(*HISTORY_COLUMNS)
    rejects_path = os.path.join(os.path.dirname(history_path.rstrip("/")), "rejects")

    def mirror(batch: DataFrame, batch_id: int) -> None:
        from tidemark.operators.history import undecodable_counts

        # One folder per batch, overwritten if the batch is retried.
        undecodable_counts(batch).write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")
        if console:
            for row in index_counts(decode_counts(batch)).select(*HISTORY_COLUMNS).toLocalIterator():
                print(*row, sep="\t")

    history = (
        indexed.writeStream.format("parquet")
        .partitionBy("day")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(checkpoint, "history"))
    )
    side = log.writeStream.foreachBatch(mirror).option("checkpointLocation", os.path.join(checkpoint, "mirror"))
    if available_now:
        history = history.trigger(availableNow=True)
        side = side.trigger(availableNow=True)
    return history.start(history_path), side.start()


def read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path``, or null if nothing is there yet. The schema keeps day folders text."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_into_history(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Upsert indexed count records into a keyed history partitioned by day of window start.

    Only the days the batch touches are read, merged (latest emission by
    ``indexed_ts``, then ``part_no``, then ``log_offset`` wins; versions add
    up) and rewritten with dynamic partition overwrite; other days stay as
    they are. The merged rows are checkpointed to the shared folder before
    the overwrite, so the job never reads the files it replaces.
    """
    shared_folder(spark)
    incoming = batch.select(
        *HISTORY_KEY, "count", "trigger_at", "indexed_ts", "part_no", "log_offset",
        F.lit(1).cast("long").alias("versions"),
        F.coalesce(F.substring("window_start", 1, 10), F.lit("unknown")).alias("part_day"),
    )
    combined = incoming
    current = read_or_none(spark, path, incoming.schema)
    if current is not None:
        # The days of a batch are few; as literals they prune the partitions that are read.
        days = [r.part_day for r in incoming.select("part_day").distinct().collect()]
        combined = current.where(F.col("part_day").isin(days)).select(*incoming.columns).unionByName(incoming)
    latest = F.max(F.struct("indexed_ts", "part_no", "log_offset", "count", "trigger_at"))
    merged = combined.groupBy(*HISTORY_KEY, "part_day").agg(latest.alias("v"), F.sum("versions").alias("versions"))
    out = merged.select(
        *HISTORY_KEY, "v.count", "v.trigger_at", "v.indexed_ts", "v.part_no", "v.log_offset", "versions", "part_day"
    ).checkpoint(eager=True)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part_day")
        .parquet(path)
    )


def write_replay(counts: DataFrame, base: str, run_name: str) -> str:
    """Write replayed counts to a new folder under ``base``; never onto existing history."""
    path = os.path.join(base, run_name)
    if os.path.exists(path):
        raise FileExistsError(f"{path} exists; a replay always goes to a new location")
    counts.write.mode("errorifexists").parquet(path)
    return path
