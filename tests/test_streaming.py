"""Real Structured Streaming runs: emission, lateness, restart, running counts and sinks."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tidemark.operators import replay
from tidemark.plans import history, streams
from tidemark.streaming import counts as count_stream
from tidemark.streaming import history as history_stream
from tidemark.streaming import ingest as ingest_stream
from tidemark.streaming.lateness import watch_late_drops
from tidemark.streaming.logs import LOG_SCHEMA

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Scripted micro-batches: (name, minute, second) per mention; one article per mention.
STEPS = [
    [("A", 0, 10), ("A", 0, 50), ("A", 1, 0), ("B", 1, 30)],
    [("B", 4, 0)],
    [("A", 0, 20), ("A", 1, 10)],
    [("C", 10, 0)],
]


def _article(event_id: str, when: dt.datetime) -> bytes:
    # A made-up article for the test.
    doc = {
        "event_id": event_id,
        "source": "finnhub",
        "fetched_at": when.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "headline": "Test headline",
        "body": None,
        "url": f"https://example.test/{event_id}",
        "category": "general",
    }
    return json.dumps(doc).encode()


def _script(spark, folder):
    spans, steps = [], []
    offset = 0
    for step_no, step in enumerate(STEPS):
        rows = []
        for name, minute, second in step:
            event_id = f"e{offset}"
            when = DAY + dt.timedelta(minutes=minute, seconds=second)
            arrival = DAY + dt.timedelta(hours=step_no)
            rows.append((offset, 0, arrival, None, _article(event_id, when)))
            spans.append((event_id, 0, name, "ORG", 0, 1))
            offset += 1
        steps.append(rows)
    spans_df = spark.createDataFrame(
        spans, "event_id string, span_no int, span_text string, label string, start_char int, end_char int"
    )
    return steps, spans_df


def _emitted(spark, out):
    if not os.path.exists(out):
        return set()
    return {
        (r.window_start.strftime("%H:%M"), r.entity, r["count"])
        for r in spark.read.parquet(out).collect()
    }


def test_scripted_stream_emits_final_windows_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    source, out, ckpt = (os.path.join(base, p) for p in ("source", "out", "ckpt"))
    steps, spans = _script(spark, base)
    expected_after = [
        set(),
        {("23:59", "A", 2), ("00:00", "A", 3), ("00:00", "B", 1)},
        {("23:59", "A", 2), ("00:00", "A", 3), ("00:00", "B", 1)},
        {("23:59", "A", 2), ("00:00", "A", 3), ("00:00", "B", 1),
         ("00:01", "A", 2), ("00:01", "B", 1), ("00:03", "B", 1), ("00:04", "B", 1)},
    ]
    dropped = 0
    for i, rows in enumerate(steps):
        spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(os.path.join(source, f"step={i}"))
        # Each step is a new run on the same checkpoint: a stop and restart every batch.
        q = count_stream.start_entity_counts(spark, source, spans, out, ckpt, available_now=True)
        q.awaitTermination(300)
        dropped += sum(n for _, n in count_stream.dropped_by_watermark(q))
        assert _emitted(spark, out) == expected_after[i], i
    assert dropped == 2


def test_late_drops_of_all_batches_are_recorded(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    source, out, ckpt = (os.path.join(base, p) for p in ("source", "out", "ckpt"))
    steps, spans = _script(spark, base)
    listener = watch_late_drops(spark)
    for i, rows in enumerate(steps):
        spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(os.path.join(source, f"step={i}"))
        q = count_stream.start_entity_counts(spark, source, spans, out, ckpt, available_now=True)
        q.awaitTermination(300)
    # Events reach a listener a little later.
    deadline = time.time() + 20
    while time.time() < deadline and sum(listener.drops.get(str(q.id), {}).values()) < 2:
        time.sleep(0.2)
    spark.streams.removeListener(listener)
    assert sum(listener.drops[str(q.id)].values()) == 2


def test_batch_replay_matches_the_stream(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    steps, spans = _script(spark, base)
    rows = [r for step in steps for r in step]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    from tidemark.operators import extract
    from tidemark.operators.articles import timed_articles

    ments = extract.mentions_from_spans(
        timed_articles(log, keep=("part_no", "log_offset", "log_ts")), spans, ("part_no", "log_offset", "log_ts", "fetched_at_ts")
    )
    got = {
        (r.window_start.strftime("%H:%M"), r.entity, r["count"])
        for r in replay.emitted_counts(replay.hourly_batches(ments)).collect()
    }
    assert got == {("23:59", "A", 2), ("00:00", "A", 3), ("00:00", "B", 1),
                   ("00:01", "A", 2), ("00:01", "B", 1), ("00:03", "B", 1), ("00:04", "B", 1)}
    late = {
        (r.window_start.strftime("%H:%M"), r.entity, r.late_mentions)
        for r in replay.late_pairs(replay.hourly_batches(ments)).collect()
    }
    assert late == {("23:59", "A", 1), ("00:00", "A", 2)}
    wm = replay.final_watermark(ments).first()[0]
    assert wm.strftime("%H:%M:%S") == "00:08:00"


def test_running_counts_send_changed_keys_each_trigger(spark):
    base = tempfile.mkdtemp(prefix="running-")
    source, out, ckpt = (os.path.join(base, p) for p in ("source", "out", "ckpt"))
    steps, spans = _script(spark, base)
    for i, rows in enumerate(steps):
        spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(os.path.join(source, f"step={i}"))
        q = count_stream.start_running_counts(spark, source, spans, out, ckpt, available_now=True)
        q.awaitTermination(300)
        sent = spark.read.parquet(out).where(F.col("batch_id") == spark.read.parquet(out).agg(F.max("batch_id")).first()[0])
        changed = {r.entity for r in sent.collect()}
        assert changed == {name for name, _, _ in STEPS[i]}
    final = (
        spark.read.parquet(out)
        .groupBy("entity")
        .agg(F.max_by("count", "batch_id").alias("count"))
        .collect()
    )
    assert {r.entity: r["count"] for r in final} == {"A": 5, "B": 2, "C": 1}


def test_count_indexing_stream_and_merge_match_batch_jobs(spark, small):
    base = tempfile.mkdtemp(prefix="indexing-")
    hist, ckpt = os.path.join(base, "history"), os.path.join(base, "ckpt")
    log = spark.read.parquet(f"{small}/count_log.parquet")
    source = os.path.join(base, "source")
    log.write.parquet(source)
    for q in history_stream.start_count_indexing(spark, source, hist, ckpt, available_now=True):
        q.awaitTermination(300)
    got = spark.read.parquet(hist).drop("batch_id")
    want = history.count_indexing(spark, small)
    cols = ["window_start", "window_end", "entity", "entity_type", "count", "trigger_at", "indexed_ts", "day"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.select(*cols).collect()), key=str)

    # Merge the indexed records in two halves; the keyed table equals the one-shot merge.
    from tidemark.operators.history import decode_counts, index_counts

    indexed = index_counts(decode_counts(log))
    upsert = os.path.join(base, "upsert")
    history_stream.merge_into_history(spark, indexed.where("part_no % 2 = 0"), upsert)
    history_stream.merge_into_history(spark, indexed.where("part_no % 2 = 1"), upsert)
    merged = spark.read.parquet(upsert).select("window_start", "window_end", "entity", "entity_type", "count", "versions")
    once = history.count_history_upsert(spark, small).select(
        "window_start", "window_end", "entity", "entity_type", "count", "versions"
    )
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_feed_ingest_stream_publishes_clean_articles(spark, small):
    from tidemark.plans import feed

    base = tempfile.mkdtemp(prefix="ingest-")
    landed, out, ckpt = (os.path.join(base, p) for p in ("landed", "out", "ckpt"))
    spark.read.parquet(f"{small}/feed_polls.parquet").write.parquet(landed)
    q = ingest_stream.start_feed_ingest(spark, landed, out, ckpt, available_now=True)
    q.awaitTermination(300)
    msgs = spark.read.parquet(os.path.join(out, "article_log"))
    assert msgs.where("key IS NOT NULL").count() == 0
    from tidemark.functions.codec import ARTICLE_SCHEMA

    decoded = msgs.select(F.from_json(F.col("value").cast("string"), ARTICLE_SCHEMA).alias("a")).select("a.*")
    cols = ["source", "fetched_at", "headline", "body", "url", "category"]
    want = feed.normalize_articles(spark, small).select(*cols)
    assert sorted(map(tuple, decoded.select(*cols).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    ids = [r.event_id for r in decoded.select("event_id").collect()]
    assert len(ids) == len(set(ids))
    stats = spark.read.parquet(os.path.join(out, "ingest_stats")).drop("batch_id")
    assert stats.count() == spark.read.parquet(f"{small}/feed_polls.parquet").count()


@pytest.fixture
def ends_by_itself(spark):
    name = "spark.sql.streaming.noDataMicroBatches.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_repoll_stream_matches_batch_rule_for_in_order_arrivals(spark, ends_by_itself):
    from tidemark.operators.articles import timed_articles
    from tidemark.operators.repoll import repoll_dedup
    from tidemark.streaming.logs import file_log_stream
    from tidemark.streaming.repoll import repoll_stream

    base = tempfile.mkdtemp(prefix="repoll-")
    source, out, ckpt = (os.path.join(base, p) for p in ("source", "out", "ckpt"))
    rows, offset = [], 0
    # Made-up re-polls: one URL polled every 40 s, another every 150 s, one without a URL.
    for step in range(3):
        batch = []
        for i in range(10):
            when = DAY + dt.timedelta(seconds=400 * step + 40 * i)
            doc = json.loads(_article(f"a{offset}", when))
            doc["url"] = "https://live" if i % 2 == 0 else "https://slow"
            if i == 9:
                doc["url"] = None
            batch.append((offset, 0, DAY + dt.timedelta(hours=step), None, json.dumps(doc).encode()))
            offset += 1
        rows.extend(batch)
        spark.createDataFrame(batch, LOG_SCHEMA).write.mode("append").parquet(os.path.join(source, f"step={step}"))
        stream = timed_articles(file_log_stream(spark, source), keep=("part_no", "log_offset")).select(
            "event_id", "url", "fetched_at_ts"
        )
        q = (
            repoll_stream(stream)
            .writeStream.format("parquet")
            .option("checkpointLocation", ckpt)
            .trigger(availableNow=True)
            .start(out)
        )
        q.awaitTermination(300)
    got = sorted(r.event_id for r in spark.read.parquet(out).collect())
    batch_df = timed_articles(spark.createDataFrame(rows, LOG_SCHEMA)).select("event_id", "url", "fetched_at_ts")
    want = sorted(r.event_id for r in repoll_dedup(batch_df).collect())
    assert got == want


def test_quarantine_stream_splits_valid_and_rejected(spark, small):
    from tidemark.plans import articles
    from tidemark.streaming.logs import start_article_quarantine

    base = tempfile.mkdtemp(prefix="quarantine-")
    source, valid, dead, ckpt = (os.path.join(base, p) for p in ("source", "valid", "dead", "ckpt"))
    spark.read.parquet(f"{small}/article_log.parquet").write.parquet(source)
    q = start_article_quarantine(spark, source, valid, dead, ckpt, available_now=True)
    q.awaitTermination(300)
    marked = articles.article_quarantine(spark, small)
    assert spark.read.parquet(dead).count() == marked.where("reason IS NOT NULL").count()
    assert spark.read.parquet(valid).count() == marked.where("reason IS NULL").count()


def test_restart_with_another_window_is_refused(spark):
    import pytest

    base = tempfile.mkdtemp(prefix="shape-")
    source, out, ckpt = (os.path.join(base, p) for p in ("source", "out", "ckpt"))
    steps, spans = _script(spark, base)
    spark.createDataFrame(steps[0], LOG_SCHEMA).write.parquet(os.path.join(source, "step=0"))
    count_stream.start_entity_counts(spark, source, spans, out, ckpt, available_now=True).awaitTermination(300)
    # The same shape resumes; another window length does not.
    count_stream.start_entity_counts(spark, source, spans, out, ckpt, available_now=True).awaitTermination(300)
    with pytest.raises(ValueError, match="belongs to a query"):
        count_stream.start_entity_counts(spark, source, spans, out, ckpt, size="5 minutes", available_now=True)


def test_replay_equals_stream_on_random_arrivals(spark):
    import random

    from tidemark.operators import extract
    from tidemark.operators.articles import timed_articles

    rng = random.Random(11)
    base = tempfile.mkdtemp(prefix="random-stream-")
    source, out, ckpt = (os.path.join(base, p) for p in ("source", "out", "ckpt"))
    names = ["A", "B", "C", "D"]
    spans, batches, offset = [], [], 0
    for step in range(5):
        rows = []
        for _ in range(rng.randint(5, 25)):
            # Made-up arrivals: fetch times drift forward with the batches, some arrive late.
            when = DAY + dt.timedelta(seconds=rng.randint(0, 600) + step * 300 - rng.choice([0, 0, 0, 400]))
            event_id = f"r{offset}"
            rows.append((offset, step % 3, DAY + dt.timedelta(hours=step), None, _article(event_id, when)))
            for k, name in enumerate(rng.sample(names, rng.randint(0, 2))):
                spans.append((event_id, k, name, rng.choice(["ORG", "PERSON"]), 0, 1))
            offset += 1
        batches.append(rows)
    spans_df = spark.createDataFrame(
        spans, "event_id string, span_no int, span_text string, label string, start_char int, end_char int"
    )
    # The real stream: each batch lands, then one run on the same checkpoint.
    for step, rows in enumerate(batches):
        spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(os.path.join(source, f"step={step}"))
        count_stream.start_entity_counts(spark, source, spans_df, out, ckpt, available_now=True).awaitTermination(300)
    got = {(r.window_start, r.entity, r.entity_type, r["count"]) for r in spark.read.parquet(out).collect()}
    # The batch replay over the whole log, micro-batches being the hours of arrival.
    log = spark.createDataFrame([r for rows in batches for r in rows], LOG_SCHEMA)
    ments = extract.mentions_from_spans(
        timed_articles(log, keep=("part_no", "log_offset", "log_ts")), spans_df, ("part_no", "log_offset", "log_ts", "fetched_at_ts")
    )
    want = {
        (r.window_start, r.entity, r.entity_type, r["count"])
        for r in replay.emitted_counts(replay.hourly_batches(ments)).collect()
    }
    assert got and got == want


def test_repoll_stream_keeps_late_first_sightings(spark, ends_by_itself):
    import datetime as dt
    import json

    from tidemark.operators.articles import timed_articles
    from tidemark.streaming.logs import LOG_SCHEMA, file_log_stream
    from tidemark.streaming.repoll import repoll_stream

    base = tempfile.mkdtemp(prefix="repoll-late-")
    source, out, ckpt = (os.path.join(base, p) for p in ("source", "out", "ckpt"))
    # Made-up articles; the second story arrives three hours after it was fetched.
    for n, (url, hour) in enumerate([("u1", 5), ("u1", 6), ("u2", 2), ("u3", 7)]):
        value = json.dumps({"event_id": f"e{n}", "url": url, "fetched_at": f"2026-03-02T0{hour}:00:00Z", "headline": "h"})
        row = (n, 0, dt.datetime(2026, 3, 2, 8), None, bytearray(value.encode()))
        spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if n in (1, 3):  # two runs of two micro-batches each
            stream = repoll_stream(timed_articles(file_log_stream(spark, source, max_files_per_trigger=1)))
            writer = stream.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(availableNow=True)
            writer.start(out).awaitTermination(300)
    assert {r.event_id for r in spark.read.parquet(out).collect()} == {"e0", "e1", "e2", "e3"}


def test_merge_without_window_start(spark):
    import datetime as dt

    from tidemark.streaming import history as history_stream

    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "history")
    schema = (
        "window_start string, window_end string, entity string, entity_type string, count long, trigger_at string, "
        "indexed_ts timestamp, part_no int, log_offset long"
    )
    # Made-up counts, one of them without a window.
    for offset, start in enumerate(["2026-03-02 00:00:00", None, None]):
        row = (start, None, "Acme", "ORG", offset, "t", dt.datetime(2026, 3, 2, offset), 0, offset)
        history_stream.merge_into_history(spark, spark.createDataFrame([row], schema), path)
    got = {(r.window_start, r["count"], r.versions) for r in spark.read.parquet(path).collect()}
    assert got == {("2026-03-02 00:00:00", 0, 1), (None, 2, 2)}


def test_repoll_stream_keeps_a_bounded_number_of_states(spark, ends_by_itself):
    from tidemark.streaming.repoll import URL_GROUPS, repoll_stream

    base = tempfile.mkdtemp(prefix="repoll-many-")
    schema = "event_id string, url string, fetched_at_ts timestamp"
    # Made-up stories, more than there are states; each is polled again after one minute and after three.
    for step, seconds in enumerate([0, 60, 180]):
        rows = spark.range(3 * URL_GROUPS).selectExpr(
            f"concat('e{step}-', id) AS event_id", "concat('https://', id) AS url", f"timestamp_seconds(1772409600 + {seconds}) AS fetched_at_ts"
        )
        rows.coalesce(1).write.mode("append").parquet(f"{base}/in")
        stream = repoll_stream(spark.readStream.schema(schema).parquet(f"{base}/in"))
        writer = stream.writeStream.format("parquet").option("checkpointLocation", f"{base}/ckpt").trigger(availableNow=True)
        query = writer.start(f"{base}/out")
        query.awaitTermination(300)
        assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= URL_GROUPS
    kept = spark.read.parquet(f"{base}/out").groupBy("url").agg(F.sort_array(F.collect_list(F.substring("event_id", 1, 2))).alias("polls"))
    assert [tuple(r) for r in kept.groupBy("polls").count().collect()] == [(["e0", "e2"], 3 * URL_GROUPS)]


def test_repoll_state_forgets_idle_urls_one_by_one():
    import pandas as pd

    from tidemark.streaming.repoll import _keep_spaced

    class State:
        """What the rule uses of a group's state, with a clock that the test sets."""

        get, exists, hasTimedOut, now, wait = None, False, False, 0, None

        def getCurrentProcessingTimeMs(self):
            return self.now

        def update(self, value):
            self.get, self.exists = value, True

        def remove(self):
            self.get, self.exists = None, False

        def setTimeoutDuration(self, wait):
            self.wait = wait

    state, rule = State(), _keep_spaced(120_000_000, 1000, ["url"])

    def arrive(now, *urls):
        state.now, state.hasTimedOut = now, not urls
        rows = pd.DataFrame({"url": urls, "event_id": ["e"] * len(urls), "t": [now * 1000] * len(urls)})
        return [url for kept in rule((0,), iter([rows]), state) for url in kept["url"]]

    assert arrive(0, "u1", "u2", "u2") == ["u1", "u2"] and state.wait == 1000
    assert arrive(600, "u2") == [] and state.wait == 400
    assert arrive(1100) == [] and state.get[0] == ["u2"] and state.wait == 500
    assert arrive(1200, "u1", "u2") == ["u1"]
    assert arrive(2300) == [] and not state.exists
