"""Live jobs: real streams in several batches, with restarts and repeated batches, against batch results."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators.articles import timed_articles
from tidemark.operators.extract import explode_mentions
from tidemark.operators.history import decode_counts, index_counts
from tidemark.operators.repoll import repoll_dedup
from tidemark.plans import entities, live
from tidemark.sources import tables
from tidemark.streaming import alerts, leaderboard
from tidemark.streaming.logs import file_log_stream

RECORD = "window_start string, window_end string, entity string, entity_type string, count int, trigger_at string"


def expected_ranking(spark, folder):
    standing = {}
    for r in index_counts(decode_counts(tables.count_log(spark, folder))).collect():
        key = r.window_start, r.window_end, r.entity, r.entity_type
        standing[key] = max(standing.get(key, ()), (r.indexed_ts, r.part_no, r.log_offset, r["count"] or 0))
    totals = Counter()
    for (_, _, entity, _), value in standing.items():
        if entity is not None:
            totals[entity] += value[3]
    return [(i + 1, e, n) for i, (e, n) in enumerate(sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:10])]


def test_leaderboard_over_one_batch(spark, small):
    got = sorted(tuple(r) for r in live.live_leaderboard(spark, small).collect())
    assert got == expected_ranking(spark, small)


def test_leaderboard_with_restarts_and_repeated_batches(spark, small):
    base = tempfile.mkdtemp(prefix="leaderboard-")
    parts = tables.count_log(spark, small).randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(f"{base}/log")
        leaderboard.start_leaderboard(
            file_log_stream(spark, f"{base}/log"), f"{base}/out", f"{base}/checkpoint", available_now=True
        ).awaitTermination()
        if i:  # the batch runs again, as after a crash before its commit
            leaderboard.merge_counts(spark, index_counts(decode_counts(part)), f"{base}/out/history", i)
    assert sorted(tuple(r) for r in leaderboard.latest_ranking(spark, f"{base}/out").collect()) == expected_ranking(spark, small)
    merged = leaderboard.read_keyed_history(spark, f"{base}/out/history").agg(F.sum("versions")).first()[0]
    assert merged == decode_counts(tables.count_log(spark, small)).count()


def known_names_of_kept_articles(spark, folder):
    kept = repoll_dedup(entities.timed(spark, folder)).select("part_no", "log_offset").distinct()
    found = entities.lexicon_entity_extraction(spark, folder).join(kept, ["part_no", "log_offset"])
    times = entities.timed(spark, folder).select("part_no", "log_offset", "fetched_at_ts").distinct()
    return explode_mentions(found.distinct().join(times, ["part_no", "log_offset"])).collect()


def first_articles(spark, folder):
    """The first article in the log for each story and known name."""
    names = {(r.part_no, r.log_offset): {e.entity for e in r.entities} for r in entities.lexicon_entity_extraction(spark, folder).collect()}
    first = {}
    timed = timed_articles(tables.article_log(spark, folder), keep=("part_no", "log_offset", "log_ts")).collect()
    for r in sorted(timed, key=lambda r: (r.log_ts, r.part_no, r.log_offset)):
        for entity in names[r.part_no, r.log_offset] if r.url is not None else ():
            first.setdefault((r.url, entity), (r.event_id, r.headline, r.fetched_at_ts))
    return {(*k, *v) for k, v in first.items()}


def test_story_alerts(spark, small):
    want = first_articles(spark, small)
    got = [tuple(r) for r in live.story_alerts(spark, small).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_story_alerts_with_restarts(spark, small):
    base = tempfile.mkdtemp(prefix="alerts-")
    log = tables.article_log(spark, small)
    cut = log.selectExpr("percentile(unix_micros(log_ts), 0.5) AS cut").first().cut
    early = F.unix_micros("log_ts") <= cut
    # The early records are delivered again with the late ones.
    for part in (log.where(early), log):
        part.coalesce(1).write.mode("append").parquet(f"{base}/log")
        alerts.start_story_alerts(
            file_log_stream(spark, f"{base}/log"), tables.entity_lexicon(spark, small), f"{base}/out", f"{base}/checkpoint",
            available_now=True,
        ).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(f"{base}/out").collect()]
    want = first_articles(spark, small)
    assert len(got) == len(want) and set(got) == want
