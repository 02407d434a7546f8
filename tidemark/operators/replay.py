"""What the windowed count stream emits, computed over a table in one batch job.

The count stream keeps a watermark W: after each micro-batch it is the latest
mention time seen so far minus a delay. A mention counts toward a window only
if the window ends after W as it stood before the mention's micro-batch, and a
window is emitted once W reaches its end. Given the micro-batch each record
arrived in, all of that is a pure function of the data:

* per micro-batch, the latest mention time (one small row per batch);
* per micro-batch, the watermark before it (a running maximum over those rows);
* per mention, whether each of its windows still counts.

So backfills, audits of lateness and tests can reproduce the stream exactly
without running hundreds of micro-batches. The real stream lives in
:mod:`tidemark.streaming.counts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.functions.times import utc_hour
from tidemark.operators.windows import KEY
from tidemark.streaming.locations import shared_folder


def _delay_us(delay: str) -> int:
    from tidemark.streaming.durations import duration_micros

    return duration_micros(delay)


def hourly_batches(mentions: DataFrame, arrival_col: str = "log_ts") -> DataFrame:
    """Tag each mention with its micro-batch: the UTC hour of its arrival time."""
    return mentions.withColumn("batch", utc_hour(arrival_col))


def batch_window_counts(
    batched: DataFrame,
    size: str = settings.WINDOW_DURATION,
    slide: str = settings.SLIDE_DURATION,
) -> DataFrame:
    """Mentions per (micro-batch, window, name, type), with the latest mention time (epoch micros).

    Everything downstream works on this pre-aggregated table. It is one
    exchange in the plan, so Spark computes it once and reuses it for the
    watermarks, the counts and the final watermark.
    """
    w = F.window("fetched_at_ts", size, slide)
    return (
        batched.groupBy("batch", w.alias("w"), *KEY)
        .agg(F.count(F.lit(1)).alias("count"), F.max(F.unix_micros("fetched_at_ts")).alias("latest"))
        .select("batch", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *KEY, "count", "latest")
    )


def watermarks(counts: DataFrame, delay: str = settings.WATERMARK_DELAY) -> DataFrame:
    """Per micro-batch holding mentions: the watermark before and after it (epoch micros).

    The running maximum works on one row per micro-batch, a table the size
    of the stream's history in batches, not on the mentions.
    """
    d = _delay_us(delay)
    per_batch = counts.groupBy("batch").agg(F.max("latest").alias("latest"))
    ordered = Window.orderBy("batch")
    before = F.max("latest").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    after = F.max("latest").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return per_batch.select("batch", (before - d).alias("w_before"), (after - d).alias("w_after"))


def final_watermark(mentions: DataFrame, delay: str = settings.WATERMARK_DELAY) -> DataFrame:
    """The watermark after the whole stream: latest mention time minus the delay."""
    d = _delay_us(delay)
    return mentions.agg(F.timestamp_micros(F.max(F.unix_micros("fetched_at_ts")) - d).alias("watermark"))


def materialized_batch_counts(
    batched: DataFrame,
    size: str = settings.WINDOW_DURATION,
    slide: str = settings.SLIDE_DURATION,
) -> DataFrame:
    """:func:`batch_window_counts`, checkpointed to the shared folder.

    The watermarks, the counts and the final watermark all read it; the
    checkpoint makes sure the article log is decoded and joined once, and
    cuts the lineage so a lost executor does not replay the whole log.
    """
    shared_folder(batched.sparkSession)
    return batch_window_counts(batched, size, slide).checkpoint(eager=True)


def windows_with_lateness(
    counts: DataFrame,
    delay: str = settings.WATERMARK_DELAY,
) -> DataFrame:
    """Per (micro-batch, window, name, type): the mentions and ``counted``, false when they came too late.

    ``counts`` is the output of :func:`batch_window_counts`. The per-batch
    watermarks join as a small table (one row per batch), which the planner
    broadcasts once it has seen its size.
    """
    marks = watermarks(counts, delay).select("batch", "w_before")
    counted = F.col("w_before").isNull() | (F.unix_micros("window_end") > F.col("w_before"))
    return counts.join(marks, on="batch", how="inner").withColumn("counted", counted)


def emitted_counts(
    batched: DataFrame,
    size: str = settings.WINDOW_DURATION,
    slide: str = settings.SLIDE_DURATION,
    delay: str = settings.WATERMARK_DELAY,
) -> DataFrame:
    """Window counts the append-mode stream emits: counted mentions of windows the final watermark closed."""
    d = _delay_us(delay)
    counts_in = materialized_batch_counts(batched, size, slide)
    marked = windows_with_lateness(counts_in, delay)
    # The final watermark is one value, applied as a scalar subquery over the same pre-aggregated table.
    w_final = counts_in.agg((F.max("latest") - d).alias("w_final")).scalar()
    counts = (
        marked.where("counted")
        .groupBy("window_start", "window_end", *KEY)
        .agg(F.sum("count").cast("long").alias("count"))
    )
    return counts.where(F.unix_micros("window_end") <= w_final)


def late_pairs(
    batched: DataFrame,
    size: str = settings.WINDOW_DURATION,
    slide: str = settings.SLIDE_DURATION,
    delay: str = settings.WATERMARK_DELAY,
) -> DataFrame:
    """Per window and name: how many mentions arrived after the window had closed."""
    marked = windows_with_lateness(materialized_batch_counts(batched, size, slide), delay).where(~F.col("counted"))
    return marked.groupBy("window_start", "window_end", *KEY).agg(F.sum("count").cast("long").alias("late_mentions"))
