"""Feed ingest: landed feed responses to clean, publishable article records.

A landed poll carries the raw response body. Items are the elements of a
JSON-array body; anything else (an error object, truncated JSON, null) is a
rejected response. Per-poll work uses higher-order array functions, so the
statistics need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import settings
from tidemark.functions.codec import ARTICLE_FIELDS, encode_json, is_json, json_array_items, number_as_sent
from tidemark.functions.text import is_blank, strip_keep_null, strip_text
from tidemark.functions.times import fetch_time_text

ITEM_FIELDS = ("headline", "url", "summary", "category")
ITEM_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in ITEM_FIELDS])

# Rejection reasons for a whole response, then for one item.
NO_PAYLOAD = "no_payload"
NOT_ARRAY = "not_array"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"
MISSING_HEADLINE = "missing_headline"
MISSING_URL = "missing_url"


def is_object(item: Column) -> Column:
    """True for an element of a JSON array that is an object (see ``json_array_items``)."""
    return F.coalesce(item.startswith("{"), F.lit(False))


def item_fields(item: Column) -> Column:
    """The four fields of an element; null when it is not an object."""
    return F.when(is_object(item), F.from_json(item, ITEM_SCHEMA))


def is_publishable(item: Column) -> Column:
    """An object element whose stripped headline and url are both non-empty."""
    fields = item_fields(item)
    return is_object(item) & (strip_text(fields["headline"]) != "") & (strip_text(fields["url"]) != "")


def scan_items(polls: DataFrame, keep: tuple[str, ...] = ("poll_id",)) -> DataFrame:
    """One row per array element: ``item_no`` (from 0), ``is_object`` and the four fields as sent."""
    exploded = polls.select(*keep, "payload", F.posexplode(json_array_items("payload")).alias("item_no", "item"))
    parsed = exploded.select("*", item_fields(F.col("item")).alias("fields"))
    sent = [number_as_sent(F.col("fields")[f], F.col("payload"), f).alias(f) for f in ITEM_FIELDS]
    # As a generator's output, the fields are parsed once, whatever is filtered by them later.
    return parsed.select(
        *keep, F.col("item_no").cast("int").alias("item_no"), is_object(F.col("item")).alias("is_object"), F.inline(F.array(F.struct(*sent)))
    )


def require_fields(items: DataFrame) -> DataFrame:
    """Object items whose headline and url are non-empty after stripping."""
    return items.where(
        F.col("is_object") & (strip_text("headline") != "") & (strip_text("url") != "")
    )


def strip_item_fields(items: DataFrame, keep: tuple[str, ...] = ("poll_id", "item_no")) -> DataFrame:
    """Object items with every field stripped; missing or blank gives ''."""
    return items.where("is_object").select(*keep, *[strip_text(f).alias(f) for f in ITEM_FIELDS])


def normalize_articles(items: DataFrame, polled_at: Column | str = "polled_at") -> DataFrame:
    """Publishable items as article records (without the event id).

    Headline and url are stripped, the summary becomes the body unchanged (an
    empty one becomes null), a blank category becomes the default, and the
    fetch time is the poll time in whole-second UTC.
    """
    body = F.when(F.col("summary") == "", F.lit(None).cast("string")).otherwise(F.col("summary"))
    category = F.when(is_blank("category"), F.lit(settings.DEFAULT_CATEGORY)).otherwise(
        strip_keep_null("category")
    )
    return require_fields(items).select(
        "poll_id",
        "item_no",
        F.lit(settings.FEED_SOURCE).alias("source"),
        fetch_time_text(polled_at).alias("fetched_at"),
        strip_text("headline").alias("headline"),
        body.alias("body"),
        strip_text("url").alias("url"),
        category.alias("category"),
    )


def assign_event_ids(articles: DataFrame) -> DataFrame:
    """A fresh random version-4 UUID per row, so each re-poll is a new event."""
    return articles.withColumn("event_id", F.expr("uuid()"))


def encode_articles_for_log(articles: DataFrame) -> DataFrame:
    """Unkeyed UTF-8 JSON messages with the seven fields; a null body is written as null."""
    value = encode_json([(f, F.col(f)) for f in ARTICLE_FIELDS], keep_nulls=True)
    return articles.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def ingest_stats(polls: DataFrame) -> DataFrame:
    """Per poll: elements returned and how many of them became articles.

    Counted per row with array functions, so no shuffle is needed.
    """
    items = json_array_items("payload")
    fetched = F.coalesce(F.size(items), F.lit(0))
    published = F.coalesce(F.size(F.filter(items, is_publishable)), F.lit(0))
    return polls.select(
        "poll_id",
        "polled_at",
        F.when(items.isNull(), F.lit(0)).otherwise(fetched).cast("long").alias("fetched"),
        F.when(items.isNull(), F.lit(0)).otherwise(published).cast("long").alias("published"),
    )


def response_reason(payload: Column | str = "payload") -> Column:
    """Why a whole response is rejected, or null when it is a JSON array."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return (
        F.when(col.isNull(), F.lit(NO_PAYLOAD))
        .when(~is_json(col), F.lit(BAD_JSON))
        .when(~col.rlike(r"^\s*\["), F.lit(NOT_ARRAY))
    )


def item_reason(item: Column, fields: Column) -> Column:
    """Why one element with these fields is rejected, or null when it can be published."""
    return (
        F.when(~is_object(item), F.lit(NOT_OBJECT))
        .when(strip_text(fields["headline"]) == "", F.lit(MISSING_HEADLINE))
        .when(strip_text(fields["url"]) == "", F.lit(MISSING_URL))
    )


def feed_rejects(polls: DataFrame) -> DataFrame:
    """Every rejected response (``item_no`` null) or element, with its reason."""
    bad_polls = polls.select(
        "poll_id", F.lit(None).cast("int").alias("item_no"), response_reason("payload").alias("reason")
    ).where(F.col("reason").isNotNull())
    # Only arrays have items.
    items = polls.select("poll_id", F.posexplode(json_array_items("payload")).alias("item_no", "item"))
    parsed = items.select("*", item_fields(F.col("item")).alias("fields"))
    bad_items = parsed.select(
        "poll_id", F.col("item_no").cast("int").alias("item_no"), item_reason(F.col("item"), F.col("fields")).alias("reason")
    ).where(F.col("reason").isNotNull())
    return bad_polls.unionByName(bad_items)
