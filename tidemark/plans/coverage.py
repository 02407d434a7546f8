"""Jobs on how the news covers names, and on what the stored history and the count stream miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import normalize_entity
from tidemark.operators import coverage as ops
from tidemark.operators import cooccurrence, extract, fullnames, history
from tidemark.operators.articles import timed_articles
from tidemark.plans import entities
from tidemark.sources import tables

POSITION = ("part_no", "log_offset", "log_ts")


def _named(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    timed = timed_articles(tables.article_log(spark, root), keep=POSITION)
    return ops.named_articles(timed, tables.recognized_spans(spark, root), keep)


def coverage_episodes(spark: SparkSession, root: str, gap_seconds: int = 3600) -> DataFrame:
    """When each name was in the news: episodes of mentions at most an hour apart, with their stories."""
    return ops.coverage_episodes(_named(spark, root, "fetched_at_ts", "url"), gap_seconds)


def lexicon_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Names that the recognizer reports and the known-name list lacks, with their likely type and spread."""
    lists = extract.entity_lists(tables.recognized_spans(spark, root))
    joined = entities.timed(spark, root).select("event_id", "url").join(lists, "event_id")
    each = joined.select("url", "entities", F.explode("entities").alias("e"))
    names = F.size(F.filter("entities", lambda other: other.entity == F.col("e.entity")))
    mentions = each.select("url", "e.entity", "e.entity_type", names.alias("names"))
    known = tables.entity_lexicon(spark, root).select(normalize_entity("term").alias("entity"))
    return ops.suggested_names(mentions, known).select("entity", "entity_type", "articles", "stories")


def history_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Window counts that the stored history lacks, has without reason or has wrong."""
    stored = history.dedup_documents(tables.count_index(spark, root))
    return ops.history_gaps(entities.article_replay(spark, root), stored)


def leaderboard_stories(spark: SparkSession, root: str) -> DataFrame:
    """The ten stories that brought each of the ten leading names the most articles."""
    named = _named(spark, root, *POSITION, "fetched_at_ts", "url", "headline")
    return ops.stories_of(named, entities.entity_leaderboard_batch(spark, root))


def entity_rank(spark: SparkSession, root: str) -> DataFrame:
    """How central each name is in the graph of names that are mentioned in the same windows."""
    windows = entities.sliding_windows(spark, root)
    return ops.entity_rank(windows.select(F.col("window_start").alias("window"), "entity"))


def entity_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of names that are mentioned in the same windows, with how many windows and how often."""
    counts = entities.windowed_counts(spark, root).groupBy(F.col("window_start").alias("window"), "entity")
    return cooccurrence.cooccurring_names(counts.agg(F.sum("count").alias("count")))


def cooccurrence_components(spark: SparkSession, root: str, least: int = 5) -> DataFrame:
    """Clusters of names that share at least ``least`` windows with another name of the cluster."""
    windows = entities.sliding_windows(spark, root)
    return cooccurrence.cooccurrence_clusters(windows.select(F.col("window_start").alias("window"), "entity"), least)


def full_name_totals(spark: SparkSession, root: str) -> DataFrame:
    """Articles per company, person or place, its short names counted with the full one."""
    return fullnames.full_name_totals(entities.timed(spark, root), tables.recognized_spans(spark, root))


def consumer_lag_monitor(spark: SparkSession, root: str) -> DataFrame:
    """How many records the count stream was behind the article log at each commit of its position."""
    return ops.consumer_lag(tables.article_log(spark, root), tables.read_table(spark, root, "stream_commits"))
