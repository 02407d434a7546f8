"""Name extraction: from recognizer spans to per-article name lists and mentions.

An extractor's output is ``event_id, entities array<struct<entity, entity_type>>``
with each (name, type) once, in first-seen order. Everything downstream
(mentions, windows, totals) is shared by every extractor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import settings
from tidemark.functions.text import normalize_entity

ENTITY_STRUCT = T.StructType(
    [T.StructField("entity", T.StringType(), True), T.StructField("entity_type", T.StringType(), True)]
)
ENTITY_LIST = T.ArrayType(ENTITY_STRUCT, True)


def empty_entity_list() -> Column:
    return F.array().cast(ENTITY_LIST)


def normalized_spans(spans: DataFrame) -> DataFrame:
    """Every span with its normalized name: ``event_id, span_no, entity``."""
    return spans.select("event_id", "span_no", normalize_entity("span_text").alias("entity"))


def typed_spans(spans: DataFrame, types: tuple[str, ...] = settings.ENTITY_TYPES) -> DataFrame:
    """Spans of the supported labels (exact, case-sensitive) with a non-empty name."""
    return (
        spans.where(F.col("label").isin(*types))
        .select("event_id", "span_no", normalize_entity("span_text").alias("entity"), F.col("label").alias("entity_type"))
        .where(F.col("entity") != "")
    )


def distinct_in_order(items: Column, order_field: str) -> Column:
    """Sort structs by ``order_field`` and keep each (entity, entity_type) once, first one wins."""
    ordered = F.array_sort(items)
    names = F.transform(
        ordered, lambda x: F.struct(x["entity"].alias("entity"), x["entity_type"].alias("entity_type"))
    )
    return F.array_distinct(names)


def entity_lists(spans: DataFrame, types: tuple[str, ...] = settings.ENTITY_TYPES) -> DataFrame:
    """One row per event id in the spans, with its distinct typed names in span order.

    An event whose spans all drop keeps its row with an empty list. The list
    per event is bounded by the recognizer's text limit, so collecting it
    per key never grows with the corpus; ``collect_set`` also collapses
    stored copies of a span inside each task, before the shuffle.
    """
    keep = F.col("label").isin(*types) & (F.col("entity") != "")
    item = F.struct("span_no", "entity", F.col("label").alias("entity_type"))
    return (
        spans.select("event_id", "span_no", "label", normalize_entity("span_text").alias("entity"))
        .groupBy("event_id")
        .agg(F.collect_set(F.when(keep, item)).alias("items"))
        .select("event_id", distinct_in_order(F.col("items"), "span_no").alias("entities"))
    )


def attach_entities(articles: DataFrame, lists: DataFrame) -> DataFrame:
    """Give every article its name list; articles without spans get an empty list."""
    joined = articles.join(lists, on="event_id", how="left")
    return joined.withColumn("entities", F.coalesce(F.col("entities"), empty_entity_list()))


def explode_mentions(articles_with_entities: DataFrame, keep: tuple[str, ...] = ("part_no", "log_offset", "fetched_at_ts")) -> DataFrame:
    """One row per article and name in its list; empty lists give no rows.

    ``explode_outer`` plus a null filter gives the same rows as ``explode``,
    but keeps the optimizer from inferring a ``size(entities) > 0`` filter
    and pushing it below the extraction, which would run the extractor
    twice per article.
    """
    return (
        articles_with_entities.select(*keep, F.explode_outer("entities").alias("e"))
        .where(F.col("e").isNotNull())
        .select(*keep, F.col("e.entity").alias("entity"), F.col("e.entity_type").alias("entity_type"))
    )


def mentions_from_spans(timed: DataFrame, spans: DataFrame, keep: tuple[str, ...] = ("part_no", "log_offset", "fetched_at_ts")) -> DataFrame:
    """Mentions of timed articles using recorded spans as the recognizer.

    Only articles that have spans can have mentions, so this is an inner join
    on ``event_id`` (a shuffle of both sides by event id; repeated deliveries
    share one list).
    """
    lists = entity_lists(spans)
    cols = tuple(dict.fromkeys((*keep, "event_id")))
    joined = timed.select(*cols).join(lists, on="event_id", how="inner")
    return explode_mentions(joined, keep)
