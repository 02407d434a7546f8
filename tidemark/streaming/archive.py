"""An archive of each story's wording that outlives the article log.

It is two tables. ``wordings`` holds each headline and body of a story once;
``sightings`` says when a wording was seen, and how often. Versions follow from
both, so late articles fall into place, even in the middle of a version.
Every batch has its own folder, which a retry replaces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.articles import timed_articles
from tidemark.streaming.history import read_or_none

_WORDINGS = "url string, wording binary, headline string, body string, batch_id long"
_SIGHTINGS = "url string, fetched_at_ts timestamp, event_id string, wording binary, records long, batch_id long"
_DAY = 86_400_000_000


def _table(spark: SparkSession, archive: str, name: str, schema: str) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    found = read_or_none(spark, os.path.join(archive, name), empty.schema)
    return empty if found is None else found


def add_articles(timed: DataFrame, archive: str, batch_id: int) -> None:
    """Add a batch of articles; adding the same batch again changes nothing. Articles without a URL are left out."""
    # JSON leaves out nulls, so a null and an empty text differ.
    wording = F.unhex(F.sha2(F.to_json(F.struct("headline", "body")), 256))
    seen = timed.where("url IS NOT NULL").withColumn("wording", wording)
    known = _table(timed.sparkSession, archive, "wordings", _WORDINGS).where(F.col("batch_id") < batch_id)
    fresh = (
        seen.groupBy("url", "wording")
        .agg(F.first(F.struct("headline", "body")).alias("w"))
        .join(known.select("url", "wording"), ["url", "wording"], "left_anti")
        .select("url", "wording", "w.headline", "w.body")
    )
    sightings = seen.groupBy("url", "fetched_at_ts", "event_id", "wording").agg(F.count("*").alias("records"))
    # Batches before this one are only read, and this one's folders only written.
    fresh.write.mode("overwrite").parquet(os.path.join(archive, "wordings", f"batch_id={batch_id}"))
    sightings.write.mode("overwrite").parquet(os.path.join(archive, "sightings", f"batch_id={batch_id}"))


def read_versions(spark: SparkSession, archive: str) -> DataFrame:
    """One row per story and version of its wording, numbered from 1 in order of time.

    A version is a run of neighbouring articles with equal headline and body. Runs
    are first found within each day and then joined across days, so a story that is
    polled all the time is spread over many tasks.
    """
    wordings = _table(spark, archive, "wordings", _WORDINGS)
    # Articles of one time and event are ordered by their text.
    text_order = Window.partitionBy("url").orderBy("headline", "body")
    numbered = wordings.withColumn("text_no", F.row_number().over(text_order))
    sightings = (
        _table(spark, archive, "sightings", _SIGHTINGS)
        .groupBy("url", "fetched_at_ts", "event_id", "wording")
        .agg(F.sum("records").alias("records"))
        .join(numbered.select("url", "wording", "text_no"), ["url", "wording"])
        .withColumn("day", F.floor(F.unix_micros("fetched_at_ts") / F.lit(_DAY)))
    )

    def runs(rows: DataFrame, within: list[str], *order: str) -> DataFrame:
        in_order = Window.partitionBy(*within).orderBy(*order)
        changed = ~F.col("text_no").eqNullSafe(F.lag("text_no").over(in_order))
        return (
            rows.withColumn("changed", changed.cast("int"))
            .withColumn("run", F.sum("changed").over(in_order))
            .groupBy(*within, "run", "text_no")
            .agg(F.min("fetched_at_ts").alias("fetched_at_ts"), F.sum("records").alias("records"))
        )

    daily = runs(sightings, ["url", "day"], "fetched_at_ts", "event_id", "text_no").withColumnRenamed("run", "day_run")
    versions = runs(daily, ["url"], "day", "day_run")
    following = F.lead("fetched_at_ts").over(Window.partitionBy("url").orderBy("run"))
    return versions.withColumn("valid_to", following).join(numbered, ["url", "text_no"]).select(
        "url", F.col("run").cast("int").alias("version"), F.col("fetched_at_ts").alias("valid_from"), "valid_to",
        "headline", "body", "records",
    )


def start_story_archive(log: DataFrame, archive: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Add the articles of a stream of log records to an archive as they arrive."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_articles(timed_articles(batch), archive, batch_id)

    writer = log.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
