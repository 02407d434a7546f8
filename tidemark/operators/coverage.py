"""How the news covers names over time: episodes, central names, stories, and gaps in stored counts and reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.extract import entity_lists
from tidemark.operators.windows import KEY
from tidemark.streaming.locations import shared_folder


def named_articles(timed: DataFrame, spans: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per article record and name it mentions under any type, with the columns ``keep``."""
    joined = timed.join(entity_lists(spans), "event_id")
    names = F.array_distinct(F.transform("entities", lambda e: e.entity))
    return joined.select(*keep, F.explode(names).alias("entity"))


def coverage_episodes(named: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Split each name's mentions into episodes separated by at least ``gap_seconds`` without any.

    ``named`` has ``entity, fetched_at_ts, url``, one row per mention. Mentions
    within one slot of the gap's length always belong together. So each slot is
    first reduced to its first and last mention, in partial aggregates, and only
    slots are put in order: a name has one row per gap, however often it occurs.
    """
    gap = gap_seconds * 1_000_000
    time = F.unix_micros("fetched_at_ts")
    slotted = named.withColumn("slot", F.floor(time / F.lit(gap)))
    slots = slotted.groupBy("entity", "slot").agg(F.min(time).alias("low"), F.max(time).alias("high"), F.count("*").alias("n"))
    in_time = Window.partitionBy("entity").orderBy("slot")
    fresh = F.coalesce(F.col("low") - F.lag("high").over(in_time) >= gap, F.lit(True))
    numbered = slots.withColumn("fresh", fresh.cast("int")).withColumn("episode", F.sum("fresh").over(in_time))
    stories = (
        slotted.where("url IS NOT NULL")
        .select("entity", "slot", "url")
        .distinct()
        .join(numbered.select("entity", "slot", "episode"), ["entity", "slot"])
        .groupBy("entity", "episode")
        .agg(F.count_distinct("url").alias("stories"))
    )
    episodes = numbered.groupBy("entity", "episode").agg(
        F.timestamp_micros(F.min("low")).alias("started"),
        F.timestamp_micros(F.max("high")).alias("ended"),
        F.sum("n").alias("mentions"),
    )
    return episodes.join(stories, ["entity", "episode"], "left").select(
        "entity", "started", "ended", "mentions", F.coalesce("stories", F.lit(0)).cast("long").alias("stories")
    )


def suggested_names(mentions: DataFrame, known: DataFrame) -> DataFrame:
    """Names that are mentioned but not in ``known`` (``entity``), with their main type and spread.

    ``mentions`` has ``entity, entity_type, url`` and ``names`` (how many types the
    article mentions the name under), one row per article, name and type.
    """
    typed = mentions.groupBy("entity", "entity_type").agg(
        F.count("*").alias("n"), F.sum(F.lit(1.0) / F.col("names")).alias("articles")
    )
    likely = F.min_by("entity_type", F.struct((-F.col("n")).alias("most"), "entity_type"))
    totals = typed.groupBy("entity").agg(likely.alias("entity_type"), F.round(F.sum("articles")).cast("long").alias("articles"))
    stories = mentions.groupBy("entity").agg(F.count_distinct("url").alias("stories"))
    return totals.join(known.select("entity").distinct(), "entity", "left_anti").join(stories, "entity")


def history_gaps(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys on which recomputed and stored window counts disagree.

    Both have ``window_start, window_end, entity, entity_type, count``, one row
    per key. They are stacked and grouped, since grouping treats null as equal to
    null and a join does not.
    """
    key = ["window_start", "window_end", *KEY]
    both = expected.select(*key, F.lit(True).alias("new"), "count").unionByName(
        stored.select(*key, F.lit(False).alias("new"), "count")
    )
    sides = both.groupBy(*key).agg(
        F.max("new").alias("is_expected"),
        (~F.min("new")).alias("is_stored"),
        F.max(F.when(F.col("new"), F.col("count"))).cast("long").alias("expected"),
        F.max(F.when(~F.col("new"), F.col("count"))).cast("long").alias("stored"),
    )
    status = (
        F.when(~F.col("is_stored"), "missing")
        .when(~F.col("is_expected"), "extra")
        .when(~F.col("expected").eqNullSafe(F.col("stored")), "different")
    )
    return sides.select(*key, status.alias("status"), "expected", "stored").where("status IS NOT NULL")


def stories_of(named: DataFrame, leaders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stories (URLs) with the most articles for each of a few names, with their latest headline.

    ``named`` has ``entity, url, headline, fetched_at_ts, log_ts, part_no,
    log_offset``; ``leaders`` has ``rank, entity``, a handful of rows.
    """
    latest = F.struct("fetched_at_ts", "log_ts", "part_no", "log_offset")
    stories = (
        named.where("url IS NOT NULL")
        .join(F.broadcast(leaders.select("rank", "entity")), "entity")
        .groupBy("rank", "entity", "url")
        .agg(
            F.max_by("headline", F.when(F.col("headline").isNotNull(), latest)).alias("headline"),
            F.count("*").alias("events"),
            F.max("fetched_at_ts").alias("last_seen"),
        )
    )
    place = F.row_number().over(Window.partitionBy("entity").orderBy(F.desc("events"), "url"))
    return (
        stories.withColumn("story_rank", place)
        .where(F.col("story_rank") <= n)
        .select("rank", "entity", "story_rank", "url", "headline", "events", "last_seen")
    )


def entity_rank(present: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, most_steps: int = 200) -> DataFrame:
    """PageRank of names that are linked by the windows they share; each shared window weighs 1.

    ``present`` has ``window, entity``, one row per name in a window. Links are
    never listed, as a busy window has a square of them. What a name receives
    through a window is the sum of what all names there give, less its own part,
    so a step costs two aggregations over ``present``. Stops when a step changes
    no score by more than ``tolerance`` of it, far enough from the fixed point's
    limit of 1e-4. Scores are checkpointed every few steps.
    """
    shared_folder(present.sparkSession)
    here = present.distinct()
    sizes = here.groupBy("window").count().where("count > 1")
    here = here.join(sizes, "window").checkpoint()
    # Links of a name over all its windows. Weight alone is already close to the result.
    names = here.groupBy("entity").agg(F.sum(F.col("count") - 1).alias("links")).checkpoint()
    n, links = names.agg(F.count("*"), F.sum("links")).first()
    scores = names.withColumn("score", F.col("links") / F.lit(float(links or 1)))
    for step in range(1, most_steps + 1):
        given = here.join(scores.select("entity", (F.col("score") / F.col("links")).alias("part")), "entity")
        pooled = given.groupBy("window").agg(F.sum("part").alias("pool"))
        received = given.join(pooled, "window").groupBy("entity").agg(F.sum(F.col("pool") - F.col("part")).alias("received"))
        scores = scores.withColumnRenamed("score", "before").join(received, "entity").select(
            "entity", "links", ((1 - damping) / max(n, 1) + damping * F.col("received")).alias("score"), "before"
        )
        if step % 3 == 0 or not n:
            scores = scores.checkpoint()
            change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
            if change is None or change <= tolerance:
                break
        scores = scores.drop("before")
    return scores.select("entity", "score")


def consumer_lag(log: DataFrame, commits: DataFrame, most_records: int = 100, slot_seconds: int = 3600) -> DataFrame:
    """How far each committed read position was behind its partition of the log, and whether to warn.

    For every commit with a position: ``end_offset`` (the first offset not yet
    appended at that time), ``lag`` (offsets from the position to there) and
    ``behind`` (more than ``most_records``). The log's end at a commit is an as-of
    lookup. It is made per hour, with the end of the hours before carried over, so
    that no task orders a whole partition of the log.
    """
    slot = F.floor(F.unix_micros("at") / F.lit(slot_seconds * 1_000_000)).alias("slot")
    appended = log.where("log_ts IS NOT NULL").groupBy(F.col("part_no").cast("long").alias("part_no"), F.col("log_ts").alias("at"))
    ends = appended.agg((F.max("log_offset") + 1).alias("end")).select("part_no", "at", slot, "end")
    read = commits.where("next_offset IS NOT NULL").select(
        "commit_id", "part_no", F.col("committed_at").alias("at"), "next_offset"
    )
    both = ends.unionByName(read.select("*", slot), allowMissingColumns=True)
    # Records appended at the time of the commit count as there.
    within = Window.partitionBy("part_no", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("part_no").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("part_no", "slot").agg(F.max("end").alias("last")).select(
        "part_no", "slot", F.max("last").over(earlier).alias("carried")
    )
    found = both.withColumn("end", F.max("end").over(within)).where("commit_id IS NOT NULL").join(carried, ["part_no", "slot"])
    end = F.greatest(F.coalesce("end", F.lit(0)), F.coalesce("carried", F.lit(0)))
    lag = F.greatest(end - F.col("next_offset"), F.lit(0))
    return found.select(
        "commit_id", "part_no", F.col("at").alias("committed_at"), "next_offset", end.alias("end_offset"), lag.alias("lag"),
        (lag > most_records).alias("behind"),
    )
