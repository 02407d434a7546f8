"""Jobs over landed feed responses: scanning, cleaning, validation and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import fetch_time_text
from tidemark.operators import ingest as ops
from tidemark.sources import tables


def _items(spark: SparkSession, root: str, keep=("poll_id",)) -> DataFrame:
    return ops.scan_items(tables.feed_polls(spark, root), keep)


def feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every JSON-array response, fields as sent."""
    return _items(spark, root)


def require_fields(spark: SparkSession, root: str) -> DataFrame:
    """Object items with a non-empty headline and url after stripping, fields as sent."""
    return ops.require_fields(_items(spark, root)).select("poll_id", "item_no", "headline", "url")


def strip_text(spark: SparkSession, root: str) -> DataFrame:
    """Object items with white space stripped from every field; missing gives ''."""
    return ops.strip_item_fields(_items(spark, root))


def normalize_articles(spark: SparkSession, root: str) -> DataFrame:
    """Valid items mapped to the article record, stamped with the poll's fetch time."""
    return ops.normalize_articles(_items(spark, root, keep=("poll_id", "polled_at")))


def stamp_fetch_time(spark: SparkSession, root: str) -> DataFrame:
    """Each poll's fetch time in the whole-second UTC wire format."""
    return tables.feed_polls(spark, root).select("poll_id", fetch_time_text("polled_at").alias("fetched_at"))


def assign_event_id(spark: SparkSession, root: str) -> DataFrame:
    """A fresh random event id for every article the feed produced."""
    return ops.assign_event_ids(normalize_articles(spark, root)).select("poll_id", "item_no", "event_id")


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per poll: items fetched and articles published."""
    return ops.ingest_stats(tables.feed_polls(spark, root))


def feed_item_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected response or item with its reason, for a dead-letter location."""
    return ops.feed_rejects(tables.feed_polls(spark, root))


def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned article events from every landed poll, ready to publish.

    :func:`tidemark.streaming.ingest.start_feed_ingest` runs the same
    transformation as a stream over newly landed responses, publishes the
    articles and records per-poll statistics.
    """
    articles = ops.assign_event_ids(normalize_articles(spark, root))
    return articles.select("poll_id", "event_id", "source", "fetched_at", "headline", "body", "url", "category")
