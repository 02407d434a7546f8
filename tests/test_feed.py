"""Feed jobs against equivalent SQL, plus the event-id form and the feed edge cases."""

import re

import pytest
from pyspark.sql import functions as F

from tidemark.operators import ingest
from tidemark.plans import feed, feed_sql

from sqlcheck import assert_same, duck

CASES = [
    ("feed_scan", feed.feed_scan, feed_sql.FEED_SCAN_SQL),
    ("require_fields", feed.require_fields, feed_sql.REQUIRE_FIELDS_SQL),
    ("strip_text", feed.strip_text, feed_sql.STRIP_TEXT_SQL),
    ("normalize_articles", feed.normalize_articles, feed_sql.NORMALIZE_ARTICLES_SQL),
    ("stamp_fetch_time", feed.stamp_fetch_time, feed_sql.STAMP_FETCH_TIME_SQL),
    ("ingest_stats", feed.ingest_stats, feed_sql.INGEST_STATS_SQL),
    ("feed_item_rejects", feed.feed_item_rejects, feed_sql.FEED_ITEM_REJECTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, medium, name, job, sql):
    assert_same(job(spark, medium), duck(medium), sql)


UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_event_ids_are_fresh_v4_uuids(spark, medium):
    rows = feed.assign_event_id(spark, medium).collect()
    ids = [r.event_id for r in rows]
    assert ids and all(UUID4.match(i) for i in ids)
    assert len(set(ids)) == len(ids)
    again = {r.event_id for r in feed.assign_event_id(spark, medium).collect()}
    assert not (again & set(ids))


def test_one_poll_of_edge_items(spark):
    payload = (
        '[{"headline": " Rates rise\\n", "url": " u1 ", "summary": "Text", "category": " top "},'
        ' {"headline": "H", "url": "u2", "summary": "", "category": null},'
        ' {"headline": "H", "url": "u3", "summary": "  ", "category": "  "},'
        ' {"headline": "\\t", "url": "u4", "summary": "Text", "category": "top"},'
        ' {"headline": "H", "summary": "Text", "category": "top"}, "not an item", 7, null]'
    )
    polls = spark.createDataFrame(
        [(1, "2024-01-01 00:00:10.75", payload), (2, "2024-01-01 00:00:20", '{"error": "x"}'),
         (3, "2024-01-01 00:00:30", "[]"), (4, "2024-01-01 00:00:40", None), (5, "2024-01-01 00:00:50", "[{")],
        "poll_id long, polled_at string, payload string",
    ).withColumn("polled_at", F.to_timestamp(F.concat("polled_at", F.lit("Z"))))
    items = ingest.scan_items(polls, ("poll_id", "polled_at"))
    arts = ingest.normalize_articles(items).orderBy("item_no").collect()
    assert [(a.headline, a.url, a.body, a.category) for a in arts] == [
        ("Rates rise", "u1", "Text", "top"),
        ("H", "u2", None, "general"),
        ("H", "u3", "  ", "general"),
    ]
    assert {a.fetched_at for a in arts} == {"2024-01-01T00:00:10Z"}
    stats = {r.poll_id: (r.fetched, r.published) for r in ingest.ingest_stats(polls).collect()}
    assert stats == {1: (8, 3), 2: (0, 0), 3: (0, 0), 4: (0, 0), 5: (0, 0)}
    rejects = {(r.poll_id, r.item_no): r.reason for r in ingest.feed_rejects(polls).collect()}
    assert rejects == {
        (1, 3): "missing_headline", (1, 4): "missing_url", (1, 5): "not_object", (1, 6): "not_object",
        (1, 7): "not_object", (2, None): "not_array", (4, None): "no_payload", (5, None): "bad_json",
    }
