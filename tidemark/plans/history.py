"""Jobs over the count log and the stored daily count index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.functions.times import utc_count_time_text
from tidemark.operators import history as ops
from tidemark.operators import report
from tidemark.operators.windows import encode_counts as encode_count_records
from tidemark.sources import tables

def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return ops.decode_counts(tables.count_log(spark, root))


def _indexed(spark: SparkSession, root: str) -> DataFrame:
    return ops.index_counts(_decoded(spark, root))


def counts_source(spark: SparkSession, root: str) -> DataFrame:
    """Decoded count messages, with the count's JSON text exactly as sent."""
    return _decoded(spark, root).select(
        "part_no", "log_offset", *ops.TEXT_FIELDS[:4], "count_text", "trigger_at"
    )


def coerce_count(spark: SparkSession, root: str) -> DataFrame:
    """Each count message's count as a whole number (numeric strings accepted)."""
    return _indexed(spark, root).select("part_no", "log_offset", "count")


def parse_trigger_time(spark: SparkSession, root: str) -> DataFrame:
    """Each count's emission time parsed into the history's time field."""
    return _indexed(spark, root).select("part_no", "log_offset", "trigger_at", "indexed_ts")


def index_day(spark: SparkSession, root: str) -> DataFrame:
    """The day partition and index name of each count."""
    return _indexed(spark, root).select(
        "part_no", "log_offset", "indexed_ts", "day", ops.index_name("day").alias("index_name")
    )


def count_indexing(spark: SparkSession, root: str) -> DataFrame:
    """Count records ready for the day-partitioned history.

    The streaming form (:func:`tidemark.streaming.history.start_count_indexing`)
    appends these rows per micro-batch and mirrors them to a console sink.
    """
    return _indexed(spark, root).select(
        *ops.TEXT_FIELDS[:4], "count", "trigger_at", "indexed_ts", "day"
    )


def count_history_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The keyed history after merging every count record: one row per window and name.

    :func:`tidemark.streaming.history.merge_into_history` applies the same
    merge batch by batch to a table partitioned by day of window start.
    """
    return ops.latest_per_key(_indexed(spark, root))


def console_sink(spark: SparkSession, root: str) -> DataFrame:
    """Indexed counts as one human-readable line each, for operators watching the stream."""
    idx = _indexed(spark, root)
    line = F.format_string(
        "%s  %-8s %-40s %6s  [%s, %s)",
        utc_count_time_text("indexed_ts"),
        F.coalesce(F.col("entity_type"), F.lit("-")),
        F.coalesce(F.col("entity"), F.lit("-")),
        F.coalesce(F.col("count").cast("string"), F.lit("-")),
        F.coalesce(F.col("window_start"), F.lit("?")),
        F.coalesce(F.col("window_end"), F.lit("?")),
    )
    return idx.select("part_no", "log_offset", "indexed_ts", "day", line.alias("line"))


def _index(spark: SparkSession, root: str) -> DataFrame:
    return tables.count_index(spark, root)


def index_scan(spark: SparkSession, root: str) -> DataFrame:
    """All daily count indices as one table, day taken from the index name."""
    return _index(spark, root).select(
        "doc_id", ops.day_of_index_name("index_name").alias("day"), "indexed_ts", "entity", "entity_type", "count"
    )


def time_range_filter(
    spark: SparkSession, root: str, start=None, end=None, condition: Column | None = None
) -> DataFrame:
    """Stored documents with ``start <= indexed_ts < end`` that meet the optional condition."""
    idx = _index(spark, root)
    pred = ops.index_name_range_predicate("index_name", start, end)
    if pred is not None:
        idx = idx.where(pred)
    out = report.in_time_range(idx, "indexed_ts", start, end, condition)
    return out.select("doc_id", "indexed_ts", "entity", "entity_type", "count")


def index_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One document per window and name, with how many replayed copies it had."""
    return ops.dedup_documents(_index(spark, root))


def encode_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents re-encoded as count messages for the count topic."""
    return encode_count_records(_index(spark, root), keep=("doc_id",))


def entity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Summed stored counts per exact name, as the report's bars show them."""
    return report.entity_totals(_index(spark, root))


def top_entities(spark: SparkSession, root: str, n: int = settings.TOP_N) -> DataFrame:
    """The ``n`` names with the highest stored totals, ties by name."""
    return report.top_n(report.entity_totals(_index(spark, root)), n)


def top_entities_report(
    spark: SparkSession, root: str, start=None, end=None, n: int = settings.TOP_N
) -> DataFrame:
    """The leaderboard from the stored history, optionally within an indexed-time range."""
    docs = time_range_filter(spark, root, start, end)
    return report.top_n(report.entity_totals(docs), n)


def top_entities_by_type(spark: SparkSession, root: str, n: int = settings.TOP_N) -> DataFrame:
    """The ``n`` most counted names within each entity type."""
    idx = _index(spark, root).where(F.col("entity").isNotNull() & F.col("entity_type").isNotNull())
    totals = idx.groupBy("entity_type", "entity").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total")
    )
    return report.top_n_per_group(totals, "entity_type", n)


def entity_type_totals(spark: SparkSession, root: str) -> DataFrame:
    """How stored counts split between organisations, people, places and products."""
    return report.entity_type_totals(_index(spark, root))


def daily_entity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each name's summed stored counts per day of indexed time."""
    return report.daily_entity_trend(_index(spark, root), ops.day_of_index_name("index_name"))


def entity_surge(
    spark: SparkSession, root: str, factor: float = 3.0, min_total: int = 5, days: int = 7
) -> DataFrame:
    """Names whose stored counts on a day jump well above their own recent level.

    Replayed copies count once, and a count belongs to the day its window
    starts. ``baseline`` is the name's average daily total over the ``days``
    days before (days without documents count as zero); days with less history
    than that before them are left out. A day is reported when
    its total is at least ``min_total`` and at least ``factor`` times the
    baseline (any total counts when the baseline is zero). The ranking
    window runs per name over its daily totals, one row per day.
    """
    from pyspark.sql import Window

    window_day = F.translate(F.substring("window_start", 1, 10), "-", ".")
    daily = report.daily_entity_trend(ops.dedup_documents(_index(spark, root)), window_day)
    first_day = daily.agg(F.min("day")).first()[0]
    day_no = F.datediff(F.to_date("day", "yyyy.MM.dd"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("entity").orderBy("day_no").rangeBetween(-days, -1)
    with_base = daily.withColumn("day_no", day_no).withColumn(
        "baseline", F.coalesce(F.sum("total").over(w), F.lit(0)).cast("double") / F.lit(float(days))
    )
    ratio = F.when(F.col("baseline") > 0, F.col("total") / F.col("baseline"))
    return (
        with_base.where(F.datediff(F.to_date("day", "yyyy.MM.dd"), F.to_date(F.lit(first_day), "yyyy.MM.dd")) >= days)
        .where((F.col("total") >= min_total) & ((F.col("baseline") == 0) | (F.col("total") >= factor * F.col("baseline"))))
        .select("day", "entity", "total", "baseline", ratio.alias("ratio"))
    )
