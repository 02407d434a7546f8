"""Coverage jobs against plain Python over the same tables."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.operators import coverage as ops
from tidemark.operators.articles import timed_articles
from tidemark.plans import coverage, entities
from tidemark.sources import tables


@pytest.fixture(scope="module")
def records(spark, small):
    """Every timed article record with its names."""
    lists = {}
    for r in entities.recorded_span_extraction(spark, small).collect():
        lists[r.part_no, r.log_offset] = [(e.entity, e.entity_type) for e in r.entities]
    timed = timed_articles(tables.article_log(spark, small), keep=("part_no", "log_offset", "log_ts")).collect()
    return [(r, lists[r.part_no, r.log_offset]) for r in timed]


def test_coverage_episodes(spark, small, records):
    mentions = defaultdict(list)
    for r, names in records:
        for entity in {e for e, _ in names}:
            mentions[entity].append((r.fetched_at_ts, r.url))
    want = set()
    for entity, rows in mentions.items():
        episode = []
        for row in [*sorted(rows, key=lambda x: x[0]), None]:
            if episode and (row is None or (row[0] - episode[-1][0]).total_seconds() >= 3600):
                want.add((entity, episode[0][0], episode[-1][0], len(episode), len({u for _, u in episode} - {None})))
                episode = []
            episode.append(row)
    got = [tuple(r) for r in coverage.coverage_episodes(spark, small).collect()]
    assert len(got) == len(want) and set(got) == want


def test_lexicon_suggestions(spark, small, records):
    known = {" ".join(r.term.split()).title() for r in spark.read.parquet(f"{small}/entity_lexicon.parquet").collect()}
    types, articles, stories = defaultdict(Counter), Counter(), defaultdict(set)
    for r, names in records:
        for entity, entity_type in names:
            types[entity][entity_type] += 1
        for entity in {e for e, _ in names}:
            articles[entity] += 1
            stories[entity] |= {r.url} - {None}
    want = {
        (e, min(t, key=lambda k: (-t[k], k)), articles[e], len(stories[e])) for e, t in types.items() if e not in known
    }
    got = [tuple(r) for r in coverage.lexicon_suggestions(spark, small).collect()]
    assert len(got) == len(want) and set(got) == want


def test_history_gap_audit(spark, small):
    key = ("window_start", "window_end", "entity", "entity_type")
    expected = {tuple(r[k] for k in key): r["count"] for r in entities.article_replay(spark, small).collect()}
    stored = {}
    for r in spark.read.parquet(f"{small}/count_index.parquet").collect():
        rank = (r.indexed_ts, r["count"] is not None, r["count"] or 0)
        own = tuple(r[k] for k in key)
        if own not in stored or rank > stored[own][0]:
            stored[own] = rank, r["count"]
    want = set()
    for k in expected.keys() | stored.keys():
        a, b = expected.get(k), stored.get(k, (None, None))[1]
        status = "missing" if k not in stored else "extra" if k not in expected else "different" if a != b else None
        if status:
            want.add((*k, status, a, b))
    got = [tuple(r) for r in coverage.history_gap_audit(spark, small).collect()]
    assert len(got) == len(want) and set(got) == want


def test_a_complete_history_has_no_gaps(spark):
    rows = [("a", "b", None, "ORG", 3), ("a", "b", "X", None, 1)]
    table = spark.createDataFrame(rows, "window_start string, window_end string, entity string, entity_type string, count int")
    assert ops.history_gaps(table, table).count() == 0


def test_leaderboard_stories(spark, small, records):
    want = set()
    for leader in entities.entity_leaderboard_batch(spark, small).collect():
        own = [r for r, names in records if r.url is not None and leader.entity in {e for e, _ in names}]
        events = Counter(r.url for r in own)
        for place, url in enumerate(sorted(events, key=lambda u: (-events[u], u))[:10], 1):
            rows = sorted((r for r in own if r.url == url), key=lambda r: (r.fetched_at_ts, r.log_ts, r.part_no, r.log_offset))
            headline = next((r.headline for r in reversed(rows) if r.headline is not None), None)
            want.add((leader["rank"], leader.entity, place, url, headline, events[url], rows[-1].fetched_at_ts))
    got = [tuple(r) for r in coverage.leaderboard_stories(spark, small).collect()]
    assert len(got) == len(want) and set(got) == want


def test_entity_rank_equals_pagerank_over_listed_pairs(spark):
    import random

    r = random.Random(1)
    rows = {(w, f"n{int(r.paretovariate(1)) % 30}") for w in range(80) for _ in range(r.randint(1, 6))}
    weight = Counter()
    for w in range(80):
        for a, b in itertools.permutations(sorted(e for v, e in rows if v == w), 2):
            weight[a, b] += 1
    nodes = sorted({a for a, _ in weight})
    total = {a: sum(n for (x, _), n in weight.items() if x == a) for a in nodes}
    score = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        new = dict.fromkeys(nodes, 0.15 / len(nodes))
        for (a, b), n in weight.items():
            new[b] += 0.85 * score[a] * n / total[a]
        score = new
    got = {x.entity: x.score for x in ops.entity_rank(spark.createDataFrame(list(rows), "window int, entity string")).collect()}
    assert got == pytest.approx(score, rel=1e-5)
    assert ops.entity_rank(spark.createDataFrame([(1, "a")], "window int, entity string")).count() == 0


def test_consumer_lag(spark, small):
    log = spark.read.parquet(f"{small}/article_log.parquet").select("part_no", "log_offset", "log_ts").collect()
    commits = spark.read.parquet(f"{small}/stream_commits.parquet").where(F.col("next_offset").isNotNull()).collect()
    got = {r.commit_id: (r.end_offset, r.lag, r.behind) for r in coverage.consumer_lag_monitor(spark, small).collect()}
    assert len(got) == len(commits)
    for c in commits:
        end = max((r.log_offset + 1 for r in log if r.part_no == c.part_no and r.log_ts <= c.committed_at), default=0)
        lag = max(0, end - c.next_offset)
        assert got[c.commit_id] == (end, lag, lag > 100)
