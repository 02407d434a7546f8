"""The story archive and search against plain Python."""

from __future__ import annotations

import itertools
import json
import math
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.operators.articles import timed_articles
from tidemark.operators.search import search
from tidemark.plans import articles, live
from tidemark.sources import tables
from tidemark.streaming import archive
from tidemark.streaming.logs import file_log_stream


def plain_versions(timed):
    stories = defaultdict(list)
    for r in timed:
        if r.url is not None:
            stories[r.url].append(r)
    want = set()

    def null_first(text):
        return (text is not None, text or "")

    for url, rows in stories.items():
        rows.sort(key=lambda r: (r.fetched_at_ts, *map(null_first, (r.event_id, r.headline, r.body))))
        runs = [list(run) for _, run in itertools.groupby(rows, key=lambda r: (r.headline, r.body))]
        for i, run in enumerate(runs):
            end = runs[i + 1][0].fetched_at_ts if i + 1 < len(runs) else None
            want.add((url, i + 1, run[0].fetched_at_ts, end, run[0].headline, run[0].body, len(run)))
    return want


def test_archive(spark, small):
    want = plain_versions(timed_articles(tables.article_log(spark, small)).collect())
    got = [tuple(r) for r in live.story_archive(spark, small).collect()]
    assert len(got) == len(want) and set(got) == want


def test_archive_with_late_articles_and_repeated_batches(spark):
    # Made-up articles: wording that returns, null and empty texts, ties, and a version over several days.
    times = ["2024-05-01T10:00:00Z", "2024-05-01T11:00:00Z", "2024-05-02T10:00:00Z", "2024-05-04T10:00:00Z", "2024-05-04T10:00:00Z"]
    texts = [("one", "a"), ("one", "a"), ("one", "a"), ("two", None), ("two", ""), ("one", "a"), (None, None), ("one", "a")]
    rows = []
    for i, (headline, body) in enumerate(texts * 4):
        fields = {"event_id": f"e{i % 3}", "fetched_at": times[i * 7 % 5], "headline": headline, "body": body, "url": ["u", "v", None][i % 3 % 2 + (i == 9)]}
        rows.append((i, 0, json.dumps(fields).encode()))
    log = spark.createDataFrame(rows, "log_offset long, part_no int, value binary").withColumn("log_ts", F.timestamp_seconds("log_offset")).withColumn("msg_key", F.lit(None).cast("binary"))
    want = plain_versions(timed_articles(log).collect())
    base = tempfile.mkdtemp(prefix="archive-")
    for batch, part in enumerate((2, 0, 1)):
        piece = log.where(F.col("log_offset") % 3 == part)
        piece.coalesce(1).write.mode("append").parquet(f"{base}/log")
        archive.start_story_archive(file_log_stream(spark, f"{base}/log"), f"{base}/archive", f"{base}/checkpoint", available_now=True).awaitTermination()
        archive.add_articles(timed_articles(piece), f"{base}/archive", batch)  # as after a crash before the commit
    got = [tuple(r) for r in archive.read_versions(spark, f"{base}/archive").collect()]
    assert len(got) == len(want) and set(got) == want
    assert archive.read_versions(spark, f"{base}/nothing").count() == 0


def plain_search(stories, phrases):
    def words(text):
        return [w.lower() for w in re.findall(r"[^\W_]+", text)]

    texts = {url: Counter(words(text)) for url, text in stories.items()}
    mean = sum(sum(c.values()) for c in texts.values()) / max(len(texts), 1)
    spread = Counter(w for c in texts.values() for w in c)
    want = {}
    for term_id, term in phrases:
        scores = {}
        for url, c in texts.items():
            hit = [w for w in set(words(term)) if w in c]
            if hit:
                scores[url] = sum(
                    math.log(1 + (len(texts) - spread[w] + 0.5) / (spread[w] + 0.5)) * 2.2 * c[w] / (c[w] + 0.3 + 0.9 * sum(c.values()) / mean)
                    for w in hit
                )
        best = sorted(scores, key=lambda u: (-round(scores[u], 6), u))[:10]
        want |= {(term_id, i + 1): (url, scores[url]) for i, url in enumerate(best)}
    return want


def check_search(rows, want):
    got = {(r.term_id, r.rank): (r.url, r.score) for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    assert [k for k in want if got[k][0] != want[k][0]] == []
    assert all(got[k][1] == pytest.approx(want[k][1], abs=1.1e-6) for k in want)


def test_search(spark, small):
    latest = {}
    for r in timed_articles(tables.article_log(spark, small), keep=("part_no", "log_offset", "log_ts")).collect():
        at = r.fetched_at_ts, r.log_ts, r.part_no, r.log_offset
        if r.url is not None and (r.url not in latest or at > latest[r.url][0]):
            latest[r.url] = at, (r.body or "") if r.headline is None else f"{r.headline} {r.body or ''}"
    phrases = [(r.term_id, r.term) for r in tables.entity_lexicon(spark, small).collect()]
    check_search(articles.story_search(spark, small).collect(), plain_search({u: t for u, (_, t) in latest.items()}, phrases))


def test_search_of_odd_texts(spark):
    stories = {"a": "Red red fox", "b": "", "c": "fox-trot FOX", "d": "Élan vital", "e": "fox trot", "f": "fox trot"}
    phrases = [(1, "Red Fox"), (2, "élan"), (3, "--"), (4, "absent"), (5, "fox Fox trot")]
    texts = spark.createDataFrame(list(stories.items()), "url string, text string")
    terms = spark.createDataFrame(phrases, "term_id long, term string")
    check_search(search(texts, terms).collect(), plain_search(stories, phrases))
    assert search(texts.limit(0), terms).count() == 0
