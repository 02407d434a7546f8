"""The live jobs run once over a whole log: they stop when they have read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import tables
from tidemark.streaming import alerts, archive, leaderboard, stories
from tidemark.streaming.locations import fresh_location
from tidemark.streaming.logs import file_log_stream


def live_story_counts(spark: SparkSession, root: str) -> DataFrame:
    """Window counts of the known names in arriving stories, re-polls suppressed, as published."""
    out = fresh_location(spark, "story-counts")
    path, glob = tables.stream_path(spark, root, tables.ARTICLE_LOG)
    log = file_log_stream(spark, path, file_glob=glob)
    query = stories.start_story_counts(
        log, tables.entity_lexicon(spark, root), out + "/messages", out + "/checkpoint", available_now=True
    )
    query.awaitTermination()
    messages = spark.read.schema("topic string, value string").parquet(out + "/messages")
    record = "window_start string, window_end string, entity string, entity_type string, count int, trigger_at string"
    return messages.select(F.from_json("value", record).alias("r")).select("r.*")


def live_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The ten names with the highest totals after every count message is merged into the history."""
    out = fresh_location(spark, "leaderboard")
    path, glob = tables.stream_path(spark, root, tables.COUNT_LOG)
    query = leaderboard.start_leaderboard(file_log_stream(spark, path, file_glob=glob), out, out + "/checkpoint", available_now=True)
    query.awaitTermination()
    return leaderboard.latest_ranking(spark, out)


def story_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per story and known name: the first article in the log that mentions it."""
    out = fresh_location(spark, "story-alerts")
    path, glob = tables.stream_path(spark, root, tables.ARTICLE_LOG)
    log = file_log_stream(spark, path, file_glob=glob)
    alerts.start_story_alerts(
        log, tables.entity_lexicon(spark, root), out + "/alerts", out + "/checkpoint", available_now=True
    ).awaitTermination()
    schema = "url string, entity string, event_id string, headline string, fetched_at_ts timestamp"
    return spark.read.schema(schema).parquet(out + "/alerts")


def story_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each story's headline and body, and how long it stood."""
    out = fresh_location(spark, "story-archive")
    path, glob = tables.stream_path(spark, root, tables.ARTICLE_LOG)
    log = file_log_stream(spark, path, file_glob=glob)
    archive.start_story_archive(log, out + "/archive", out + "/checkpoint", available_now=True).awaitTermination()
    return archive.read_versions(spark, out + "/archive")
