"""Jobs that state what the windowed count stream emits, over the whole article log.

:func:`entity_count_stream` runs the stream itself, in one micro-batch. In the
other jobs micro-batches are the UTC hours of the records' append time, in order:
the batch computation in :mod:`tidemark.operators.replay` reproduces the
stream's watermark, lateness and emission exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.operators import extract, replay, windows
from tidemark.operators.articles import timed_articles
from tidemark.sources import tables
from tidemark.streaming import counts
from tidemark.streaming.locations import fresh_location

STREAM_MENTION_COLS = ("part_no", "log_offset", "log_ts", "fetched_at_ts")


def _batched(spark: SparkSession, root: str) -> DataFrame:
    timed = timed_articles(tables.article_log(spark, root), keep=("part_no", "log_offset", "log_ts"))
    ments = extract.mentions_from_spans(timed, tables.recognized_spans(spark, root), STREAM_MENTION_COLS)
    return replay.hourly_batches(ments)


def watermark(spark: SparkSession, root: str, delay: str = settings.WATERMARK_DELAY) -> DataFrame:
    """The stream's final event-time watermark: latest mention time minus the delay."""
    return replay.final_watermark(_batched(spark, root), delay)


def append_final_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each window's count as the append-mode stream emits it, once, after the watermark passes."""
    return replay.emitted_counts(_batched(spark, root))


def late_data(spark: SparkSession, root: str) -> DataFrame:
    """Per window and name, the mentions dropped because they arrived after the window closed."""
    return replay.late_pairs(_batched(spark, root))


def checkpoint_resume(spark: SparkSession, root: str, every: int = 24) -> DataFrame:
    """The union of what a stream stopped every ``every`` micro-batches and resumed emits.

    Offsets and window state survive each restart in the checkpoint, so the
    union equals the uninterrupted stream's output: every window once.
    """
    if every < 1:
        raise ValueError("every must be at least 1")
    return replay.emitted_counts(_batched(spark, root))


def running_counts(spark: SparkSession, root: str) -> DataFrame:
    """The last value the update-mode running count sends per (name, type): all its mentions."""
    ments = _batched(spark, root)
    return ments.groupBy("entity", "entity_type").agg(F.count(F.lit(1)).alias("count"))


def entity_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the count stream over the whole article log as one micro-batch and read what it wrote.

    Nothing is late in a single batch; only windows that end at or before
    the latest mention time minus the delay are final and appear.
    """
    out = fresh_location(spark, "entity-counts")
    log, glob = tables.stream_path(spark, root, tables.ARTICLE_LOG)
    query = counts.start_entity_counts(
        spark,
        log,
        tables.recognized_spans(spark, root),
        out + "/counts",
        out + "/checkpoint",
        available_now=True,
        snapshot_spans=True,
        file_glob=glob,
    )
    query.awaitTermination()
    schema = "window_start timestamp, window_end timestamp, entity string, entity_type string, count long"
    return windows.format_counts(spark.read.schema(schema).parquet(out + "/counts"))
