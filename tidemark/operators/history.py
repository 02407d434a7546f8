"""Count messages and the day-partitioned count history built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.functions.codec import (
    decode_count,
    is_json_object,
    utf8_text,
    whole_number,
)
from tidemark.functions.times import index_day, parse_trigger_time, utc_instant

TEXT_FIELDS = ("window_start", "window_end", "entity", "entity_type", "trigger_at")
HISTORY_KEY = ("window_start", "window_end", "entity", "entity_type")


def decode_counts(log: DataFrame, keep: tuple[str, ...] = ("part_no", "log_offset", "log_ts")) -> DataFrame:
    """One row per message that parses as a JSON object, fields as text.

    ``count_raw`` is the count field as text (a number's digits or a string's
    content); ``count_text`` is its JSON text exactly as sent.
    """
    fields = F.array_compact(F.array(decode_count(utf8_text("value"))))
    return log.select(*keep, F.inline(fields))


def undecodable_counts(log: DataFrame) -> DataFrame:
    """Messages set aside because they are not JSON objects."""
    return log.where(~is_json_object(utf8_text("value")))


def index_counts(decoded: DataFrame) -> DataFrame:
    """Coerce the count, stamp the parsed emission time and its UTC day.

    Where ``trigger_at`` is missing or unparseable the record's append time
    (``log_ts``) stands in.
    """
    indexed_ts = F.coalesce(parse_trigger_time("trigger_at"), F.col("log_ts"))
    return (
        decoded.withColumn("count", whole_number("count_raw"))
        .withColumn("indexed_ts", indexed_ts)
        .withColumn("day", index_day("indexed_ts"))
    )


def index_name(day: Column | str = "day") -> Column:
    col = F.col(day) if isinstance(day, str) else day
    return F.concat(F.lit(settings.INDEX_PREFIX), col)


def day_of_index_name(name: Column | str = "index_name") -> Column:
    """The ``yyyy.MM.dd`` part of an index name."""
    col = F.col(name) if isinstance(name, str) else name
    return F.regexp_extract(col, r"(\d{4}\.\d{2}\.\d{2})$", 1)


def latest_per_key(indexed: DataFrame) -> DataFrame:
    """Merge count records per (window, name): latest emission wins, all versions counted.

    Latest is by ``indexed_ts``, then ``part_no``, then ``log_offset``. A
    ``max`` over a struct aggregates partially before the shuffle, so a
    heavily replayed key costs one row per task. Null keys match each other.
    """
    latest = F.max(F.struct("indexed_ts", "part_no", "log_offset", "count", "trigger_at"))
    return (
        indexed.groupBy(*HISTORY_KEY)
        .agg(latest.alias("v"), F.count(F.lit(1)).alias("versions"))
        .select(*HISTORY_KEY, "v.count", "v.trigger_at", "v.indexed_ts", "versions")
    )


def dedup_documents(index: DataFrame) -> DataFrame:
    """One stored document per (window, name): latest ``indexed_ts``, then the larger count, then the smaller id.

    ``copies`` is how many documents share the key.
    """
    order = F.struct(
        (-F.unix_micros("indexed_ts")).alias("a"),
        F.coalesce(-F.col("count"), F.lit(2**63 - 1)).alias("b"),
        F.col("doc_id").alias("c"),
        F.col("count").alias("count"),
    )
    return (
        index.groupBy(*HISTORY_KEY)
        .agg(F.min(order).alias("k"), F.count(F.lit(1)).alias("copies"))
        .select(*HISTORY_KEY, F.col("k.c").alias("doc_id"), F.col("k.count").alias("count"), "copies")
    )


def day_range_predicate(day_col: str, start=None, end=None) -> Column | None:
    """A predicate on a ``yyyy.MM.dd`` day column that keeps every day the range touches.

    It lets a day-partitioned history skip whole partitions; the exact
    time predicate still applies afterwards.
    """
    pred = None
    if start is not None:
        lo = index_day(utc_instant(start))
        pred = F.col(day_col) >= lo
    if end is not None:
        hi = index_day(utc_instant(end))
        p = F.col(day_col) <= hi
        pred = p if pred is None else pred & p
    return pred


def index_name_range_predicate(name_col: str, start=None, end=None) -> Column | None:
    """A predicate on ``entity-counts-yyyy.MM.dd`` names keeping every day the range touches.

    Index names sort by day, so this is a plain string range that Parquet
    min/max statistics can use to skip row groups of a flat index table.
    """
    pred = None
    if start is not None:
        pred = F.col(name_col) >= index_name(index_day(utc_instant(start)))
    if end is not None:
        p = F.col(name_col) <= index_name(index_day(utc_instant(end)))
        pred = p if pred is None else pred & p
    return pred
