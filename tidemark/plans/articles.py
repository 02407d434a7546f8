"""Jobs over the article log alone: decoding, validation, timing and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.functions.times import utc_hour
from tidemark.operators import articles as ops
from tidemark.operators import search
from tidemark.operators.repoll import repoll_dedup as keep_repoll_spaced
from tidemark.sources import tables


def decode_articles(spark: SparkSession, root: str) -> DataFrame:
    """The seven article fields of every non-empty message; malformed ones give nulls."""
    return ops.decode_articles(tables.article_log(spark, root))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Decoded articles whose fetch time matches the strict wire pattern, as an instant."""
    log = tables.article_log(spark, root)
    return ops.timed_articles(log).select("part_no", "log_offset", "event_id", "fetched_at", "fetched_at_ts")


def build_content(spark: SparkSession, root: str) -> DataFrame:
    """The text names are extracted from: headline, space, body."""
    timed = ops.timed_articles(tables.article_log(spark, root))
    return timed.select("part_no", "log_offset", "event_id", ops.content().alias("content"))


def bound_text(spark: SparkSession, root: str, limit: int = settings.TEXT_LIMIT) -> DataFrame:
    """Content cut to its first ``limit`` code points; blank content gives null."""
    timed = ops.timed_articles(tables.article_log(spark, root))
    return timed.select("part_no", "log_offset", "event_id", ops.bounded_text(ops.content(), limit).alias("bounded"))


def article_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every record with the reason it is rejected (null when valid) and its raw text."""
    return ops.quarantine(tables.article_log(spark, root))


def redelivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per published event: its earliest delivery and the number of copies."""
    timed = ops.timed_articles(tables.article_log(spark, root), keep=("part_no", "log_offset", "log_ts"))
    return ops.redelivery_dedup(timed)


def story_persistence(spark: SparkSession, root: str) -> DataFrame:
    """How long each story (URL) stays in the feed and how many events it produced."""
    return ops.story_persistence(ops.timed_articles(tables.article_log(spark, root)))


def article_sink(spark: SparkSession, root: str) -> DataFrame:
    """Article messages re-encoded with exactly the seven article fields."""
    return ops.encode_articles(tables.article_log(spark, root))


def repoll_dedup(spark: SparkSession, root: str, min_gap_seconds: int = 120) -> DataFrame:
    """Articles left after suppressing re-polls of the same URL within the gap."""
    timed = ops.timed_articles(tables.article_log(spark, root))
    return keep_repoll_spaced(timed, min_gap_seconds).select("event_id", "url", "fetched_at_ts")


def _delays(spark: SparkSession, root: str) -> DataFrame:
    timed = ops.timed_articles(tables.article_log(spark, root), keep=("part_no", "log_ts"))
    delay = (F.unix_micros("log_ts") - F.unix_micros("fetched_at_ts")) / F.lit(1_000_000.0)
    return timed.select("part_no", "fetched_at_ts", "log_ts", delay.alias("delay"))


def approx_delay_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per partition: estimated 50th, 90th and 99th percentile of append delay, and the exact maximum.

    ``percentile_approx`` keeps a mergeable sketch per task, so the shuffle
    carries sketches, not delays.
    """
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (
        _delays(spark, root)
        .groupBy("part_no")
        .agg(q.alias("q"), F.max("delay").alias("max_delay"))
        .select(
            "part_no",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
            "max_delay",
        )
    )


def publish_delay_profile(spark: SparkSession, root: str, late_after_seconds: int = 120) -> DataFrame:
    """Per fetch hour and partition: records, records appended later than the delay, worst delay."""
    d = _delays(spark, root)
    delay_us = F.unix_micros("log_ts") - F.unix_micros("fetched_at_ts")
    return d.groupBy(utc_hour("fetched_at_ts").alias("hour"), "part_no").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late_records"),
        # Whole seconds, truncated toward zero.
        (F.max(delay_us) / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
    )


def story_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten most relevant stories for every name of the known-name list."""
    timed = ops.timed_articles(tables.article_log(spark, root), keep=(*ops.POSITION, "log_ts"))
    return search.search(search.latest_stories(timed), tables.entity_lexicon(spark, root))
