"""Article-log jobs against equivalent SQL, plus re-poll suppression against a brute force."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators.repoll import repoll_dedup
from tidemark.plans import articles, articles_sql, entities

from sqlcheck import assert_same, duck

CASES = [
    ("decode_articles", articles.decode_articles, articles_sql.DECODE_ARTICLES_SQL),
    ("parse_event_time", articles.parse_event_time, articles_sql.PARSE_EVENT_TIME_SQL),
    ("build_content", articles.build_content, articles_sql.BUILD_CONTENT_SQL),
    ("bound_text", articles.bound_text, articles_sql.BOUND_TEXT_SQL),
    ("article_quarantine", articles.article_quarantine, articles_sql.ARTICLE_QUARANTINE_SQL),
    ("redelivery_dedup", articles.redelivery_dedup, articles_sql.REDELIVERY_DEDUP_SQL),
    ("story_persistence", articles.story_persistence, articles_sql.STORY_PERSISTENCE_SQL),
    ("article_sink", articles.article_sink, articles_sql.ARTICLE_SINK_SQL),
    ("publish_delay_profile", articles.publish_delay_profile, articles_sql.PUBLISH_DELAY_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, medium, name, job, sql):
    assert_same(job(spark, medium), duck(medium), sql)


def brute_force_repoll(rows, gap):
    """Keep the first article per URL and each later one at least ``gap`` after the last kept."""
    by_url = {}
    for r in rows:
        by_url.setdefault(r[1], []).append(r)
    kept = []
    for url, items in by_url.items():
        if url is None:
            kept.extend(items)
            continue
        last = None
        for r in sorted(items, key=lambda r: (r[2], r[0])):
            if last is None or r[2] - last >= gap:
                kept.append(r)
                last = r[2]
    return sorted(kept, key=lambda r: (str(r[1]), r[2], r[0]))


def test_repoll_matches_brute_force_on_built_rows(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    # A dense URL polled every 10 seconds across chunk edges, a sparse one, ties and a null URL.
    for i in range(200):
        rows.append((f"e{i:04d}", "https://live", base + dt.timedelta(seconds=10 * i)))
    for i in range(20):
        rows.append((f"s{i:04d}", "https://story", base + dt.timedelta(seconds=97 * i + 3500)))
    rows += [("t1", "https://tie", base), ("t0", "https://tie", base), ("t2", "https://tie", base + dt.timedelta(seconds=120))]
    rows += [("n1", None, base), ("n2", None, base)]
    df = spark.createDataFrame(rows, "event_id string, url string, fetched_at_ts timestamp")
    for chunk in (60, 300, 3600):
        got = repoll_dedup(df, 120, chunk_seconds=chunk).collect()
        got = sorted([(r.event_id, r.url, r.fetched_at_ts) for r in got], key=lambda r: (str(r[1]), r[2], r[0]))
        assert got == brute_force_repoll(rows, dt.timedelta(seconds=120)), chunk


def test_repoll_matches_brute_force_on_article_log(spark, medium):
    got = articles.repoll_dedup(spark, medium)
    timed = articles.parse_event_time(spark, medium)
    src = articles.decode_articles(spark, medium).select("part_no", "log_offset", "url")
    # Brute force over the decoded rows (small table).
    joined = timed.join(src, ["part_no", "log_offset"]).select("event_id", "url", "fetched_at_ts").collect()
    want = brute_force_repoll([tuple(r) for r in joined], dt.timedelta(seconds=120))
    rows = sorted([tuple(r) for r in got.collect()], key=lambda r: (str(r[1]), r[2], r[0]))
    assert len(rows) == len(want)
    assert [(r[1], r[2]) for r in rows] == [(r[1], r[2]) for r in want]


def test_dedup_window_counts_against_plain_python(spark, medium):
    log = entities.timed(spark, medium).select("event_id", "url", "fetched_at_ts").collect()
    names = {}
    for r in entities.distinct_entities(spark, medium).collect():
        names[r.event_id] = {(e.entity, e.entity_type) for e in r.entities}
    want = Counter()
    for event_id, _, at in brute_force_repoll([tuple(r) for r in log], dt.timedelta(seconds=120)):
        minute = at.replace(second=0, microsecond=0)
        for name in names.get(event_id, ()):
            want.update((minute - dt.timedelta(minutes=back), *name) for back in (0, 1))
    got = entities.dedup_window_counts(spark, medium).collect()
    assert {(r.window_start, r.entity, r.entity_type): r["count"] for r in got} == want and len(got) == len(want)


def test_repoll_keeps_one_of_many_articles_of_a_second(spark):
    at = dt.datetime(2024, 1, 1, 12)
    rows = [(f"e{i:05d}", "https://live", at + dt.timedelta(seconds=i % 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "event_id string, url string, fetched_at_ts timestamp")
    assert [r.event_id for r in repoll_dedup(df).collect()] == ["e00000"]
    with pytest.raises(ValueError):
        repoll_dedup(df, 0)


def test_repoll_random_timelines_match_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    base = dt.datetime(2024, 1, 1)
    row = st.tuples(
        st.sampled_from(["u1", "u2", "u3", None]),
        st.integers(min_value=0, max_value=4 * 3600),
        st.integers(min_value=0, max_value=40),
    )

    @settings(max_examples=3, deadline=None)
    @given(st.lists(row, min_size=1, max_size=300))
    def check(items):
        rows = [(f"e{n:03d}", url, base + dt.timedelta(seconds=sec)) for url, sec, n in items]
        df = spark.createDataFrame(rows, "event_id string, url string, fetched_at_ts timestamp")
        got = sorted(
            [(r.event_id, r.url, r.fetched_at_ts) for r in repoll_dedup(df, 120, chunk_seconds=600).collect()],
            key=lambda r: (str(r[1]), r[2], r[0]),
        )
        want = brute_force_repoll(rows, dt.timedelta(seconds=120))
        assert [(r[1], r[2], r[0]) for r in got] == [(r[1], r[2], r[0]) for r in want]

    check()
