"""Re-poll suppression on a stream, before extraction.

The stream remembers the fetch time of each URL's last kept article. A new
article is kept when it comes at least ``gap`` after it. A URL is forgotten when
no article of it has come for ``idle``, measured by the clock. There is no
watermark, so late articles reach the rule as well: the first sighting of a story
is kept however late it arrives.

URLs are dealt over ``URL_GROUPS`` groups, and a group's URLs are looked at
together. Spark's work for a group takes far longer than the rule for a URL.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators.articles import POSITION
from tidemark.workers import ship_package

# Groups of URLs that share a state. A checkpoint belongs to one number.
URL_GROUPS = 1024

_STATE = T.StructType(
    [
        T.StructField("urls", T.ArrayType(T.StringType())),
        T.StructField("last_kept_us", T.ArrayType(T.LongType())),
        T.StructField("seen_ms", T.ArrayType(T.LongType())),
    ]
)


def _keep_spaced(gap_us: int, idle_ms: int | None, out_cols: list[str]):
    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        urls, kept_us, seen_ms = state.get if state.exists else ([], [], [])
        last, seen = dict(zip(urls, kept_us)), dict(zip(urls, seen_ms))
        now = 0 if idle_ms is None else state.getCurrentProcessingTimeMs()
        if not state.hasTimedOut:
            pdf = pd.concat(list(batches), ignore_index=True)
            # At one time, articles without an event id come first.
            pdf = pdf.sort_values(["t", "event_id", *[c for c in POSITION if c in pdf]], kind="mergesort", na_position="first")
            kept = []
            for at, (url, t) in enumerate(zip(pdf["url"].tolist(), pdf["t"].tolist())):
                if url not in last or t - last[url] >= gap_us:
                    kept.append(at)
                    last[url] = t
                seen[url] = now
            yield pdf.iloc[kept][out_cols]
        if idle_ms is not None:
            last = {url: t for url, t in last.items() if seen[url] + idle_ms > now}
        if not last:
            state.remove()
            return
        state.update((list(last), list(last.values()), [seen[url] for url in last]))
        if idle_ms is not None:
            state.setTimeoutDuration(min(seen[url] for url in last) + idle_ms - now)

    return run


def repoll_stream(
    timed: DataFrame, gap_seconds: int = 120, idle_seconds: int | None = 86_400
) -> DataFrame:
    """A stream of timed articles with re-polls closer than ``gap_seconds`` per URL removed.

    With ``idle_seconds=None``, stories are remembered for good. Otherwise, a query that should end by itself (``availableNow``) needs
    ``spark.sql.streaming.noDataMicroBatches.enabled=false``: Spark otherwise
    goes on with empty micro-batches, to look for idle stories.
    """
    gap_us = int(gap_seconds) * 1_000_000
    idle_ms = None if idle_seconds is None else max(gap_us // 1000, idle_seconds * 1000)
    ship_package(timed.sparkSession)
    cols = timed.columns
    url_group = F.pmod(F.xxhash64("url"), F.lit(URL_GROUPS))
    with_t = timed.withColumn("t", F.unix_micros("fetched_at_ts")).withColumn("url_group", url_group)
    schema = T.StructType([f for f in timed.schema.fields])
    kept = (
        with_t.where(F.col("url").isNotNull())
        .groupBy("url_group")
        .applyInPandasWithState(
            _keep_spaced(gap_us, idle_ms, cols),
            schema,
            _STATE,
            "append",
            GroupStateTimeout.NoTimeout if idle_ms is None else GroupStateTimeout.ProcessingTimeTimeout,
        )
    )
    return kept.unionByName(timed.where(F.col("url").isNull()))
