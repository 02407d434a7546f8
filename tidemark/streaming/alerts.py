"""Alerts on arriving news: each known name once per story, at the first article that mentions it.

Per URL the stream remembers the names it has reported, for good. They live in
the query's checkpoint, so a stopped query goes on without losing or repeating an
alert. Many stories fit better into Spark's RocksDB state store than in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators.articles import POSITION, bounded_text, content, timed_articles
from tidemark.operators.lexicon import attach_listed_entities
from tidemark.streaming.counts import ensure_query_shape
from tidemark.workers import ship_package

_ALERT = "url string, entity string, event_id string, headline string, fetched_us long"


def _first_mentions(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    # Names hold no line breaks.
    told = set(state.get[0].split("\n")) if state.exists else set()
    first: dict[str, tuple] = {}
    for batch in batches:
        for row in batch.itertuples(index=False):
            place = row.log_us, row.part_no, row.log_offset
            for name in row.names:
                if name not in told and (name not in first or place < first[name][0]):
                    first[name] = place, row.event_id, row.headline, row.fetched_us
    if first:
        state.update(("\n".join(sorted(told | first.keys())),))
        rows = [(key[0], name, *found[1:]) for name, found in first.items()]
        yield pd.DataFrame(rows, columns=["url", "entity", "event_id", "headline", "fetched_us"])


def story_alerts(log: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The first article of each story (URL) that mentions a known name, from a stream of log records.

    First means first in the log, within the batch that brings the first such
    article. Articles without a URL give no alert, and late ones count like others.
    """
    ship_package(log.sparkSession)
    timed = timed_articles(log, keep=(*POSITION, "log_ts")).where("url IS NOT NULL")
    found = attach_listed_entities(timed, bounded_text(content()), lexicon)
    # Times as numbers: pandas holds only some centuries.
    rows = found.select(
        "url", "event_id", "headline", *POSITION, F.unix_micros("fetched_at_ts").alias("fetched_us"),
        F.unix_micros("log_ts").alias("log_us"), F.array_distinct(F.transform("entities", lambda e: e.entity)).alias("names"),
    )
    alerts = rows.groupBy("url").applyInPandasWithState(
        _first_mentions, _ALERT, "told string", "append", GroupStateTimeout.NoTimeout
    )
    return alerts.select("url", "entity", "event_id", "headline", F.timestamp_micros("fetched_us").alias("fetched_at_ts"))


def start_story_alerts(
    log: DataFrame, lexicon: DataFrame, out: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append each alert to the Parquet folder ``out`` with the batch that brings its article."""
    ensure_query_shape(log.sparkSession, checkpoint, {"query": "story_alerts"})
    writer = story_alerts(log, lexicon).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(out)
