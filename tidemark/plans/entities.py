"""Jobs from the article log and recognizer spans to names, mentions and window counts.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
tables, and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.operators import extract, report, windows
from tidemark.operators.articles import timed_articles
from tidemark.sources import tables

MENTION_COLS = ("part_no", "log_offset", "fetched_at_ts")


def timed(spark: SparkSession, root: str) -> DataFrame:
    """Decoded articles with a valid fetch time; every record counts."""
    return timed_articles(tables.article_log(spark, root))


def mentions(spark: SparkSession, root: str) -> DataFrame:
    """One row per timed article record and distinct normalized (name, type)."""
    return extract.mentions_from_spans(timed(spark, root), tables.recognized_spans(spark, root), MENTION_COLS)


def normalize_entity(spark: SparkSession, root: str) -> DataFrame:
    """Every recognized span's name, white space collapsed and title-cased."""
    return extract.normalized_spans(tables.recognized_spans(spark, root))


def filter_entity_types(spark: SparkSession, root: str) -> DataFrame:
    """Spans of the four supported labels whose normalized name is not empty."""
    return extract.typed_spans(tables.recognized_spans(spark, root))


def distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    """Each event's distinct (name, type) pairs, in first-seen order."""
    return extract.entity_lists(tables.recognized_spans(spark, root))


def recorded_span_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Every timed article with its name list, using recorded spans as the recognizer."""
    arts = timed(spark, root).select("part_no", "log_offset", "event_id")
    lists = extract.entity_lists(tables.recognized_spans(spark, root))
    return extract.attach_entities(arts, lists).select("part_no", "log_offset", "event_id", "entities")


def explode_mentions(spark: SparkSession, root: str) -> DataFrame:
    """One mention row per timed article and name, at the article's fetch time."""
    return mentions(spark, root).select("part_no", "log_offset", "fetched_at_ts", "entity", "entity_type")


def sliding_windows(
    spark: SparkSession,
    root: str,
    size: str = settings.WINDOW_DURATION,
    slide: str = settings.SLIDE_DURATION,
) -> DataFrame:
    """Every mention in every window that holds it (two per mention by default)."""
    return windows.assign_windows(mentions(spark, root), size=size, slide=slide).select(
        "part_no", "log_offset", "entity", "entity_type", "window_start", "window_end"
    )


def windowed_counts(
    spark: SparkSession,
    root: str,
    size: str = settings.WINDOW_DURATION,
    slide: str = settings.SLIDE_DURATION,
) -> DataFrame:
    """Mentions per sliding window, name and type, over the whole article log."""
    return windows.windowed_counts(mentions(spark, root), size=size, slide=slide)


def format_counts(spark: SparkSession, root: str) -> DataFrame:
    """Window counts as wire records stamped with the time of the run."""
    return windows.format_counts(windowed_counts(spark, root))


def article_replay(spark: SparkSession, root: str) -> DataFrame:
    """Batch backfill: every window count from every retained article record.

    Unlike the stream nothing is late and the last windows appear too. The
    caller writes the result to a new location, never onto live history
    (see :func:`tidemark.streaming.history.write_replay`).
    """
    return windows.format_counts(windowed_counts(spark, root))


def entity_leaderboard_batch(spark: SparkSession, root: str, n: int = settings.TOP_N) -> DataFrame:
    """The ten most mentioned names as the report shows them, from the raw log.

    Window counts are summed per name over all windows and types, so each
    mention counts once per overlapping window that holds it.
    """
    counts = windowed_counts(spark, root)
    return report.top_n(report.entity_totals(counts), n)


def true_entity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Article records per name, without the double counting of overlapping windows."""
    return report.true_entity_totals(mentions(spark, root))


def entity_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per (name, type): first and last mention, mention rows and distinct events."""
    ments = extract.mentions_from_spans(
        timed(spark, root), tables.recognized_spans(spark, root), ("fetched_at_ts", "event_id")
    )
    return ments.groupBy("entity", "entity_type").agg(
        F.min("fetched_at_ts").alias("first_seen"),
        F.max("fetched_at_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("articles"),
        F.count_distinct("event_id").alias("event_ids"),
    )


def ambiguous_entity_types(spark: SparkSession, root: str) -> DataFrame:
    """Names given more than one type, with the mention count under each type."""
    per_type = mentions(spark, root).groupBy("entity", "entity_type").agg(F.count(F.lit(1)).alias("mentions"))
    multi = per_type.groupBy("entity").agg(F.count(F.lit(1)).alias("types")).where(F.col("types") > 1)
    return per_type.join(multi.select("entity"), on="entity", how="left_semi").select(
        "entity", "entity_type", "mentions"
    )


def approx_distinct_entities(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct names per UTC day, with a HyperLogLog++ sketch per day."""
    from tidemark.functions.times import utc_date

    return (
        mentions(spark, root)
        .groupBy(utc_date("fetched_at_ts").alias("day"))
        .agg(F.approx_count_distinct("entity", rsd=rsd).cast("long").alias("names"))
    )


def _lexicon_articles(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import lexicon
    from tidemark.operators.articles import bounded_text, content

    found = lexicon.attach_listed_entities(
        timed(spark, root), bounded_text(content()), tables.entity_lexicon(spark, root)
    )
    return found.select("part_no", "log_offset", "event_id", "fetched_at_ts", "entities")


def lexicon_entity_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Every timed article with the known names found in its first 1000 characters."""
    return _lexicon_articles(spark, root).select("part_no", "log_offset", "event_id", "entities")


def lexicon_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Articles per sliding window and known name, with the name list as the recognizer."""
    ments = extract.explode_mentions(_lexicon_articles(spark, root), MENTION_COLS)
    return windows.windowed_counts(ments)


def dedup_window_counts(spark: SparkSession, root: str, gap_seconds: int = 120) -> DataFrame:
    """Window counts after suppressing re-polled copies of each story within the gap."""
    from tidemark.operators.repoll import repoll_dedup

    kept = repoll_dedup(timed(spark, root).select("part_no", "log_offset", "event_id", "url", "fetched_at_ts"), gap_seconds)
    ments = extract.mentions_from_spans(kept, tables.recognized_spans(spark, root), MENTION_COLS)
    return windows.windowed_counts(ments)


def extract_isolated(spark: SparkSession, root: str, fail_on: frozenset[str] = frozenset()) -> DataFrame:
    """Names per timed article from a recognizer run row by row, failures isolated.

    The recognizer replays the recorded spans (raising on the event ids in
    ``fail_on``); an article it fails on gets an empty list and an error
    note, and every other article is unaffected.
    """
    from tidemark.operators.articles import bounded_text, content
    from tidemark.operators.recognizer import RecordedSpans, recognize

    arts = timed(spark, root).select("part_no", "log_offset", "event_id", bounded_text(content()).alias("bounded"))
    recorded = (
        tables.recognized_spans(spark, root)
        .groupBy("event_id")
        .agg(F.collect_set(F.struct("span_no", "span_text", "label")).alias("recorded"))
    )
    rows = arts.join(recorded, on="event_id", how="left")
    return recognize(rows, RecordedSpans(fail_on)).select("part_no", "log_offset", "event_id", "entities", "error")


def category_entity_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mentions per feed category and entity type, with the number of distinct names.

    Shows which feed sections drive which kinds of names; every timed
    article record counts, as in the window counts.
    """
    ments = extract.mentions_from_spans(timed(spark, root), tables.recognized_spans(spark, root), ("category",))
    return ments.groupBy("category", "entity_type").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("entity").alias("names")
    )


def lexicon_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How well the known-name list agrees with the recognizer, per entity type.

    Per published event (copies of a record count once), the recognizer's
    names come from the recorded spans and the list's names from matching
    the same bounded text. ``recognized`` and ``listed`` count (event, name)
    pairs found by each; ``both`` counts pairs found by both, so
    ``both / recognized`` is the list's recall against the recognizer.
    """
    from tidemark.operators import lexicon
    from tidemark.operators.articles import bounded_text, content

    events = (
        timed(spark, root)
        .where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.first(bounded_text(content()), ignorenulls=True).alias("text"))
    )
    lists = extract.entity_lists(tables.recognized_spans(spark, root))
    recognized = extract.attach_entities(events, lists).select("text", F.col("entities").alias("recognized"))
    per_event = lexicon.attach_listed_entities(
        recognized, F.col("text"), tables.entity_lexicon(spark, root), out="listed"
    )
    tagged = per_event.select(
        F.explode(
            F.concat(
                F.transform("recognized", lambda e: F.struct(e["entity_type"].alias("t"), F.lit(1).alias("r"), F.array_contains(F.col("listed"), e).cast("int").alias("b"), F.lit(0).alias("l"))),
                F.transform("listed", lambda e: F.struct(e["entity_type"].alias("t"), F.lit(0).alias("r"), F.lit(0).alias("b"), F.lit(1).alias("l"))),
            )
        ).alias("x")
    )
    return tagged.groupBy(F.col("x.t").alias("entity_type")).agg(
        F.sum("x.r").cast("long").alias("recognized"),
        F.sum("x.l").cast("long").alias("listed"),
        F.sum("x.b").cast("long").alias("both"),
    )
