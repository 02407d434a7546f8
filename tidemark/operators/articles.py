"""Article records: decoding, validation, timing and per-story statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.functions.codec import (
    ARTICLE_FIELDS,
    ARTICLE_SCHEMA,
    decode_json_fields,
    encode_json,
    is_empty_message,
    utf8_text,
)
from tidemark.functions.text import code_point_prefix, is_blank
from tidemark.functions.times import parse_fetched_at

# Columns that locate a record in its log.
POSITION = ("part_no", "log_offset")

# Rejection reasons, checked in this order.
REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed"
REASON_MISSING_FIELD = "missing_field"
REASON_BAD_TIME = "bad_time"

# Fields an article must carry; body may be null.
REQUIRED_FIELDS = ("event_id", "source", "fetched_at", "headline", "url")


def decode_articles(log: DataFrame, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """One row per non-empty message, with the seven article fields as text.

    A message that is not a JSON object keeps its row with every field null;
    null, empty and white-space-only messages give no row. Unknown fields are
    ignored and nothing is trimmed.
    """
    text = utf8_text("value")
    fields = F.array_compact(F.array(decode_json_fields(text, ARTICLE_SCHEMA)))
    # As a generator's output, the fields are parsed once, whatever is filtered by them later.
    return log.where(~is_empty_message(text)).select(*keep, F.inline_outer(fields))


def timed_articles(log: DataFrame, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Decoded articles whose fetch time parses, with ``fetched_at_ts`` added.

    Every record counts: a message stored twice gives two rows.
    """
    decoded = decode_articles(log, keep)
    return decoded.withColumn("fetched_at_ts", parse_fetched_at("fetched_at")).where(
        F.col("fetched_at_ts").isNotNull()
    )


def content(headline: Column | str = "headline", body: Column | str = "body") -> Column:
    """Headline, one space, body; a null body leaves the trailing space.

    A null headline is skipped with its space, giving the body alone.
    """
    h = F.col(headline) if isinstance(headline, str) else headline
    b = F.col(body) if isinstance(body, str) else body
    return F.when(h.isNull(), F.coalesce(b, F.lit(""))).otherwise(
        F.concat(h, F.lit(" "), F.coalesce(b, F.lit("")))
    )


def bounded_text(text: Column | str, limit: int = settings.TEXT_LIMIT) -> Column:
    """Null for blank text, else the first ``limit`` code points.

    The cut happens before any white-space clean-up, so it may split a name.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(is_blank(col), F.lit(None).cast("string")).otherwise(code_point_prefix(col, limit))


def rejection_reason(text: Column, article: Column) -> Column:
    """The first reason why a message, decoded to ``article``, is no valid one; null if it is."""
    missing = F.lit(False)
    for f in REQUIRED_FIELDS:
        missing = missing | article[f].isNull()
    return (
        F.when(is_empty_message(text), F.lit(REASON_EMPTY))
        .when(article.isNull(), F.lit(REASON_MALFORMED))
        .when(missing, F.lit(REASON_MISSING_FIELD))
        .when(parse_fetched_at(article["fetched_at"]).isNull(), F.lit(REASON_BAD_TIME))
    )


def quarantine(log: DataFrame) -> DataFrame:
    """Every record with the first reason it is invalid, or null when valid.

    ``raw`` is the message as UTF-8 text, so a dead-letter sink can keep it.
    """
    text = utf8_text("value")
    decoded = log.select("part_no", "log_offset", text.alias("raw"), decode_json_fields(text, ARTICLE_SCHEMA).alias("article"))
    return decoded.select("part_no", "log_offset", rejection_reason(F.col("raw"), F.col("article")).alias("reason"), "raw")


def redelivery_dedup(timed: DataFrame) -> DataFrame:
    """One row per event id: the earliest delivery, and how many there were.

    The earliest is by ``log_ts``, then ``part_no``, then ``log_offset``. The
    aggregate is partial before the shuffle, so a hot event id costs one
    pre-aggregated row per task, not one per copy.
    """
    first = F.min(F.struct("log_ts", "part_no", "log_offset"))
    return (
        timed.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("event_id", "first.part_no", "first.log_offset", "copies")
    )


def story_persistence(timed: DataFrame) -> DataFrame:
    """Per URL: records, distinct events, first and last fetch and the dwell time."""
    return (
        timed.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("event_id").alias("event_ids"),
            F.min("fetched_at_ts").alias("first_seen"),
            F.max("fetched_at_ts").alias("last_seen"),
        )
        .withColumn(
            "dwell_seconds",
            F.floor((F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(1_000_000)).cast(
                "long"
            ),
        )
    )


def encode_articles(log: DataFrame) -> DataFrame:
    """Article messages as compact JSON with the seven fields in order.

    Only records that decode as JSON objects are kept; a missing field is
    written as ``null`` and unknown fields are dropped.
    """
    fields = F.array_compact(F.array(decode_json_fields(utf8_text("value"), ARTICLE_SCHEMA)))
    value = encode_json([(f, F.col(f)) for f in ARTICLE_FIELDS], keep_nulls=True)
    return log.select("part_no", "log_offset", F.inline(fields)).select("part_no", "log_offset", value.alias("value"))
