"""A keyed count history kept by a stream, and the ranking refreshed with it.

The history is a table partitioned by day of window start. Each day has two
slots. A batch reads a day's latest state from before it and writes the new
state, marked with the batch's number, into the other slot. A batch that is run
again finds the same earlier state and writes the same result, so nothing counts
twice, wherever the first attempt stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import settings
from tidemark.operators.history import HISTORY_KEY, decode_counts, index_counts
from tidemark.operators.report import entity_totals, top_n
from tidemark.streaming.history import read_or_none
from tidemark.streaming.locations import shared_folder

_STATE = (
    "window_start string, window_end string, entity string, entity_type string, count long, trigger_at string, "
    "indexed_ts timestamp, part_no int, log_offset long, versions long, batch long, part_day string, slot int"
)


def _latest_slots(state: DataFrame, before: int | None = None) -> DataFrame:
    """One row per day: its slot with the latest batch (lower than ``before``)."""
    marks = state.select("part_day", "slot", "batch").distinct()
    if before is not None:
        marks = marks.where(F.col("batch") < before)
    return marks.groupBy("part_day").agg(F.max_by("slot", "batch").alias("slot"))


def read_keyed_history(spark: SparkSession, path: str) -> DataFrame:
    """The standing count of every window and name, with how many records it merged (``versions``)."""
    state = read_or_none(spark, path, spark.createDataFrame([], _STATE).schema)
    if state is None:
        return spark.createDataFrame([], _STATE).drop("batch", "slot")
    return state.join(F.broadcast(_latest_slots(state)), ["part_day", "slot"]).drop("batch", "slot")


def merge_counts(spark: SparkSession, indexed: DataFrame, path: str, batch_id: int) -> None:
    """Merge a batch of indexed count records into the history; running the same batch again changes nothing.

    Of the records of one window and name, the one with the latest
    ``indexed_ts`` stands, then the greatest ``part_no`` and ``log_offset``.
    Only the days of the batch are read and written.
    """
    shared_folder(spark)
    incoming = indexed.select(
        *HISTORY_KEY, "count", "trigger_at", "indexed_ts", "part_no", "log_offset", F.lit(1).cast("long").alias("versions"),
        F.coalesce(F.nullif(F.substring("window_start", 1, 10), F.lit("")), F.lit("unknown")).alias("part_day"),
    )
    # A batch has few days. As literals they prune the folders that are read.
    days = [r.part_day for r in incoming.select("part_day").distinct().collect()]
    if not days:
        return
    both, slot = incoming, F.lit(0)
    state = read_or_none(spark, path, spark.createDataFrame([], _STATE).schema)
    if state is not None:
        state = state.where(F.col("part_day").isin(days))
        latest = {r.part_day: r.slot for r in _latest_slots(state, before=batch_id).collect()}
        held = F.lit(False)
        for day, old in latest.items():
            held = held | ((F.col("part_day") == day) & (F.col("slot") == old))
            if old == 0:
                slot = F.when(F.col("part_day") == day, 1).otherwise(slot)
        both = state.where(held & (F.col("batch") < batch_id)).select(*incoming.columns).unionByName(incoming)
    standing = F.max(F.struct("indexed_ts", "part_no", "log_offset", "count", "trigger_at")).alias("v")
    merged = both.groupBy(*HISTORY_KEY, "part_day").agg(standing, F.sum("versions").alias("versions"))
    merged.select(
        *HISTORY_KEY, "v.count", "v.trigger_at", "v.indexed_ts", "v.part_no", "v.log_offset", "versions",
        F.lit(batch_id).cast("long").alias("batch"), "part_day", slot.cast("int").alias("slot"),
    ).checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part_day", "slot").parquet(path)


def start_leaderboard(
    log: DataFrame, out: str, checkpoint: str, n: int = settings.TOP_N, available_now: bool = False
) -> StreamingQuery:
    """Merge arriving count messages into ``out/history`` and write the ranking to ``out/ranking`` after every batch.

    ``log`` is a stream of count records; start a topic from its earliest offset.
    """
    spark = log.sparkSession

    def refresh(batch: DataFrame, batch_id: int) -> None:
        merge_counts(spark, index_counts(decode_counts(batch)), os.path.join(out, "history"), batch_id)
        totals = entity_totals(read_keyed_history(spark, os.path.join(out, "history")))
        # Readers take the folder with the highest number.
        top_n(totals, n).write.mode("overwrite").parquet(os.path.join(out, "ranking", f"batch_id={batch_id}"))

    writer = log.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_ranking(spark: SparkSession, out: str) -> DataFrame:
    """The ranking after the last batch: ``rank, entity, total``."""
    every = read_or_none(
        spark, os.path.join(out, "ranking"), spark.createDataFrame([], "rank int, entity string, total long, batch_id long").schema
    )
    if every is None:
        return spark.createDataFrame([], "rank int, entity string, total long")
    newest = every.withColumn("last", F.max("batch_id").over(Window.partitionBy()))
    return newest.where("batch_id = last").select("rank", "entity", "total")
