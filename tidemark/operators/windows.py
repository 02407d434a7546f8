"""Sliding event-time windows and the count records they produce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.functions.codec import encode_json
from tidemark.functions.times import utc_count_time_text

KEY = ("entity", "entity_type")


def assign_windows(
    mentions: DataFrame,
    time_col: str = "fetched_at_ts",
    size: str = settings.WINDOW_DURATION,
    slide: str = settings.SLIDE_DURATION,
) -> DataFrame:
    """One row per mention and epoch-aligned window ``[start, start + size)`` holding it.

    Starts are whole multiples of ``slide``; with ``slide == size`` the windows
    tumble. ``window_start`` and ``window_end`` are timestamps.
    """
    w = F.window(time_col, size, slide)
    return mentions.withColumn("w", w).select(
        "*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")
    ).drop("w")


def windowed_counts(
    mentions: DataFrame,
    time_col: str = "fetched_at_ts",
    size: str = settings.WINDOW_DURATION,
    slide: str = settings.SLIDE_DURATION,
) -> DataFrame:
    """Mentions per (window, entity, entity_type); windows without mentions give no row.

    Planned as a partial hash aggregate before the shuffle, so a hot name
    costs one row per task and window before the exchange.
    """
    return (
        mentions.groupBy(F.window(time_col, size, slide).alias("w"), *KEY)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            *KEY,
            "count",
        )
    )


def format_counts(counts: DataFrame, trigger_at: Column | None = None) -> DataFrame:
    """The wire record: bounds as UTC text, count as int, and the emission time.

    ``trigger_at`` defaults to the time of the run (one value per query).
    """
    stamp = trigger_at if trigger_at is not None else F.current_timestamp()
    return counts.select(
        utc_count_time_text("window_start").alias("window_start"),
        utc_count_time_text("window_end").alias("window_end"),
        *KEY,
        F.col("count").cast("int").alias("count"),
        utc_count_time_text(stamp).alias("trigger_at"),
    )


def encode_counts(records: DataFrame, topic: str = settings.COUNT_TOPIC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Count records as compact JSON with the six fields in order; null fields are left out."""
    fields = [
        ("window_start", F.col("window_start")),
        ("window_end", F.col("window_end")),
        ("entity", F.col("entity")),
        ("entity_type", F.col("entity_type")),
        ("count", F.col("count")),
        ("trigger_at", F.col("trigger_at")),
    ]
    return records.select(*keep, F.lit(topic).alias("topic"), encode_json(fields, keep_nulls=False).alias("value"))
