"""Re-poll suppression: keep a story at most once per gap, per URL.

Per URL, articles are ordered by fetch time then event id; the first is
kept and each later one only if it comes at least ``gap`` after the last
kept one. The rule is sequential, and one live-blog URL can carry a large
share of all records, so a URL is never handled in one task. Instead its
timeline is cut into fixed chunks:

1. Per (url, chunk), a chain that enters the chunk with threshold ``T``
   starts at the first article at or after ``T``. Only articles in the first
   ``gap`` of a chunk (plus the first one after that) can be such a start,
   since the last kept article before the chunk is older than the chunk.
   Each task summarises its chunk as "start candidate -> last kept time",
   merging candidates whose chains meet (chains that meet stay together).
2. Per URL, the small summaries are composed in time order to find each
   chunk's real entry threshold.
3. Per (url, chunk), the chain is replayed from that threshold.

Of articles with the same URL and fetch time only the first can be kept, so
the others go before any of this, in a partial aggregate. Fetch times are whole
seconds: a URL has at most 3600 articles left in an hour, however many arrived.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.workers import ship_package

# Length of one chunk of a URL's timeline.
DEFAULT_CHUNK_SECONDS = 3600

_SUMMARY_SCHEMA = "url string, chunk long, cand_max_us long, exit_us long"
_ENTRY_SCHEMA = "url string, chunk long, entry_us long"


def _chains(t: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """For sorted times: the next kept index after each row, and where each row's chain ends."""
    n = len(t)
    nxt = np.searchsorted(t, t + gap, side="left")
    last = np.empty(n, dtype=np.int64)
    for i in range(n - 1, -1, -1):
        last[i] = i if nxt[i] >= n else last[nxt[i]]
    return nxt, last


def _summarise(gap: int, chunk_us: int):
    """Per bucket: for every (url, chunk) in it, the start-candidate -> exit summary."""

    def one(url, chunk, t: np.ndarray) -> pd.DataFrame:
        _, last = _chains(t, gap)
        start = int(chunk) * chunk_us
        m = int(np.searchsorted(t, start + gap, side="left"))
        cands = np.arange(min(m + 1, len(t)))
        exits = t[last[cands]]
        # Merge consecutive candidates with the same exit; keep the latest candidate time of each run.
        keep = np.ones(len(cands), dtype=bool)
        keep[:-1] = exits[1:] != exits[:-1]
        return pd.DataFrame({"url": url, "chunk": chunk, "cand_max_us": t[cands][keep], "exit_us": exits[keep]})

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["url", "chunk", "t", "event_id"], kind="mergesort")
        parts = [
            one(url, chunk, g["t"].to_numpy(dtype=np.int64))
            for (url, chunk), g in pdf.groupby(["url", "chunk"], sort=False)
        ]
        if not parts:
            return pd.DataFrame({"url": [], "chunk": [], "cand_max_us": [], "exit_us": []})
        return pd.concat(parts, ignore_index=True)

    return run


def _compose(gap: int):
    """Per bucket: for every url in it, each chunk's entry threshold, in time order."""

    def one(url, pdf: pd.DataFrame) -> pd.DataFrame:
        out_chunks, out_entry = [], []
        threshold = None
        for chunk, g in pdf.groupby("chunk", sort=True):
            out_chunks.append(chunk)
            out_entry.append(threshold)
            cand = g["cand_max_us"].to_numpy(dtype=np.int64)
            exits = g["exit_us"].to_numpy(dtype=np.int64)
            if threshold is None:
                threshold = int(exits[0]) + gap
                continue
            i = int(np.searchsorted(cand, threshold, side="left"))
            if i < len(cand):
                threshold = int(exits[i]) + gap
        return pd.DataFrame({"url": url, "chunk": out_chunks, "entry_us": pd.array(out_entry, dtype="Int64")})

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["url", "chunk", "cand_max_us"], kind="mergesort")
        parts = [one(url, g) for url, g in pdf.groupby("url", sort=False)]
        if not parts:
            return pd.DataFrame({"url": [], "chunk": [], "entry_us": pd.array([], dtype="Int64")})
        return pd.concat(parts, ignore_index=True)

    return run


def _replay(gap: int, out_cols: list[str]):
    """Per bucket: replay every (url, chunk) chain from its entry threshold; keep the chain."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["url", "chunk", "t", "event_id"], kind="mergesort").reset_index(drop=True)
        kept: list[int] = []
        for _, g in pdf.groupby(["url", "chunk"], sort=False):
            t = g["t"].to_numpy(dtype=np.int64)
            nxt = np.searchsorted(t, t + gap, side="left")
            entry = g["entry_us"].iloc[0]
            i = 0 if pd.isna(entry) else int(np.searchsorted(t, int(entry), side="left"))
            base = g.index[0]
            while i < len(t):
                kept.append(base + i)
                i = int(nxt[i])
        return pdf.loc[kept, out_cols]

    return run


def repoll_dedup(
    timed: DataFrame,
    gap_seconds: int = 120,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    buckets: int | None = None,
) -> DataFrame:
    """Articles kept after suppressing re-polls closer than ``gap_seconds`` per URL.

    Articles with a null URL are all kept. Returns the input's columns.
    ``gap_seconds`` must be positive.
    Work is grouped into ``buckets`` (default: the session's shuffle
    partitions) by a hash of (url, chunk), so one Python call handles many
    small chunks while a hot URL's chunks still land in different buckets.
    A bucket is held in memory as one pandas frame of five narrow columns;
    on large inputs choose ``buckets`` so each holds at most a few million
    articles (for example, input rows / 2,000,000).
    """
    if gap_seconds <= 0:
        raise ValueError("gap_seconds must be positive")
    spark = timed.sparkSession
    ship_package(spark)
    n = int(buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    gap = int(gap_seconds) * 1_000_000
    chunk_us = int(chunk_seconds) * 1_000_000
    cols = timed.columns
    with_t = timed.withColumn("t", F.unix_micros("fetched_at_ts"))
    others = [c for c in cols if c not in ("url", "event_id")]
    first = F.min(F.struct(F.col("event_id").isNull().alias("without_id"), "event_id", *others)).alias("first")
    keyed = (
        with_t.where(F.col("url").isNotNull())
        .groupBy("url", "t")
        .agg(first)
        .select("url", "t", *[F.col("first")[c].alias(c) for c in cols if c != "url"])
        .withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_us)))
    )
    chunk_bucket = F.pmod(F.xxhash64("url", "chunk"), F.lit(n))

    summaries = (
        keyed.select("url", "chunk", "t", "event_id")
        .groupBy(chunk_bucket.alias("bucket"))
        .applyInPandas(_summarise(gap, chunk_us), _SUMMARY_SCHEMA)
    )
    entries = summaries.groupBy(F.pmod(F.xxhash64("url"), F.lit(n)).alias("bucket")).applyInPandas(
        _compose(gap), _ENTRY_SCHEMA
    )
    staged = keyed.join(entries, on=["url", "chunk"], how="inner")
    schema = T.StructType([f for f in with_t.schema.fields if f.name in cols])
    kept = staged.groupBy(chunk_bucket.alias("bucket")).applyInPandas(_replay(gap, cols), schema)
    no_url = timed.where(F.col("url").isNull())
    return kept.select(*cols).unionByName(no_url)
