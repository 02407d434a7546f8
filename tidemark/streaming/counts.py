"""The windowed count stream: article log in, finished window counts out.

    log records -> decode -> valid fetch time -> names (stream-static join
    with the recognizer's spans) -> one row per name -> watermark ->
    sliding-window count -> append mode -> JSON messages

The watermark follows the explode, so only mentions move event time, and
in append mode each window is emitted once, when the watermark passes its
end; its state is then dropped. Offsets and window state live in the
query's checkpoint, so a restart resumes exactly. A checkpoint belongs to
one query shape: changing the window, slide or key needs a new one, and
Spark refuses to resume an incompatible state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import settings
from tidemark.operators import extract
from tidemark.operators.articles import timed_articles
from tidemark.operators.windows import KEY, encode_counts, format_counts
from tidemark.streaming.locations import shared_folder
from tidemark.streaming.logs import file_log_stream

MENTION_COLS = ("part_no", "log_offset", "fetched_at_ts")


def name_lists_snapshot(spans: DataFrame) -> DataFrame:
    """Per-event name lists from recorded spans, computed once and checkpointed.

    A stream-static join re-reads its static side every micro-batch; joining
    against this snapshot keeps each batch from re-aggregating the whole
    span table. Spans recorded after the snapshot are not seen.
    """
    shared_folder(spans.sparkSession)
    return extract.entity_lists(spans).checkpoint(eager=True)


def mention_stream(log: DataFrame, spans: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """Mentions of a stream of log records, names taken from recorded spans (a static table).

    ``lists`` (from :func:`name_lists_snapshot`) replaces the per-batch
    aggregation of ``spans`` when given.
    """
    timed = timed_articles(log)
    if lists is None:
        return extract.mentions_from_spans(timed, spans, MENTION_COLS)
    joined = timed.select(*MENTION_COLS, "event_id").join(lists, on="event_id", how="inner")
    return extract.explode_mentions(joined, MENTION_COLS)


def window_count_stream(
    mentions: DataFrame,
    size: str = settings.WINDOW_DURATION,
    slide: str = settings.SLIDE_DURATION,
    delay: str = settings.WATERMARK_DELAY,
) -> DataFrame:
    """Streaming window counts with the watermark on mention time."""
    return (
        mentions.withWatermark("fetched_at_ts", delay)
        .groupBy(F.window("fetched_at_ts", size, slide).alias("w"), *KEY)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *KEY, "count")
    )


def ensure_query_shape(spark: SparkSession, checkpoint: str, shape: dict[str, str]) -> None:
    """Record the query's shape next to its state, and refuse to resume a different one.

    Spark checks the schema of stored state but not, for example, the
    window length, so resuming with another window would silently mix old
    and new state. The shape is stored as a one-row table inside the
    checkpoint folder on first start.
    """
    from pyspark.errors import AnalysisException

    path = checkpoint.rstrip("/") + "/query_shape"
    wanted = dict(sorted(shape.items()))
    try:
        stored = spark.read.json(path).first()
    except AnalysisException:
        stored = None
    if stored is None:
        spark.createDataFrame([wanted]).coalesce(1).write.mode("errorifexists").json(path)
        return
    found = {k: stored[k] for k in stored.asDict()}
    if found != wanted:
        raise ValueError(f"checkpoint {checkpoint} belongs to a query with {found}; this one is {wanted}")


def start_entity_counts(
    spark: SparkSession,
    article_log: str,
    spans: DataFrame,
    out: str,
    checkpoint: str,
    size: str = settings.WINDOW_DURATION,
    slide: str = settings.SLIDE_DURATION,
    delay: str = settings.WATERMARK_DELAY,
    available_now: bool = False,
    as_messages: bool = False,
    max_files_per_trigger: int | None = None,
    snapshot_spans: bool = False,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Start the count stream over a landed article log, appending finished windows to ``out``.

    With ``as_messages`` the rows are the count topic's ``topic, value``
    JSON messages (the Kafka sink takes the same rows); otherwise they are
    typed window counts. Mentions dropped as late are reported in each
    progress event's ``numRowsDroppedByWatermark``. With ``snapshot_spans``
    the span table is turned into name lists once, at start: cheaper, but only
    right for a replay, because spans recorded later are then never seen.
    ``file_glob`` keeps only the log files whose names match it.
    """
    ensure_query_shape(
        spark,
        checkpoint,
        {"query": "entity_counts", "size": size, "slide": slide, "delay": delay, "messages": str(as_messages)},
    )
    log = file_log_stream(spark, article_log, max_files_per_trigger, file_glob)
    lists = name_lists_snapshot(spans) if snapshot_spans else None
    counts = window_count_stream(mention_stream(log, spans, lists), size, slide, delay)
    if as_messages:
        counts = encode_counts(format_counts(counts))
    writer = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out)


def start_running_counts(
    spark: SparkSession,
    article_log: str,
    spans: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Running mention counts per (name, type) since the start, in update mode.

    Each trigger writes only the keys whose count changed, with their new
    totals, into its own ``batch_id=N`` folder (rewritten if the batch is
    retried), so the last row per key is its current count.
    The counts live in the checkpoint's state store; there is no window, so
    state grows with the number of distinct names, not with time.
    """
    log = file_log_stream(spark, article_log)
    counts = mention_stream(log, spans).groupBy(*KEY).agg(F.count(F.lit(1)).alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch, overwritten if the batch is retried: each trigger lands exactly once.
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dropped_by_watermark(query: StreamingQuery) -> list[tuple[int, int]]:
    """``(batch id, late rows dropped)`` for each recent micro-batch of a stateful query.

    Spark counts dropped rows after the partial aggregation, so a late
    mention counts once per late window group it would have fed.
    """
    out = []
    for progress in query.recentProgress:
        dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in progress.get("stateOperators", []))
        out.append((progress["batchId"], dropped))
    return out
