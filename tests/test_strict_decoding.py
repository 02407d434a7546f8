"""Malformed messages, exact numbers and strict times. All messages are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.codec import ARTICLE_SCHEMA, decode_json_fields, is_json_object, json_field_text, whole_number
from tidemark.functions.times import parse_fetched_at, utc_instant
from tidemark.operators.ingest import scan_items


def test_only_whole_json_objects_count(spark):
    good = ['{}', ' {"a": 1} ', '{"a": {"b": [1]}}', '{"a": "x } ] y"}']
    bad = ['{"a": 1} junk', '{"a": 1}, {"a": 2}', "{'a': 1}", '{"a": 1', "[]", "null", "1", "", '{"a":1}]', None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r.ok for r in df.select(is_json_object("t").alias("ok")).collect()] == [True] * len(good) + [False] * len(bad)
    broken = spark.createDataFrame([(bytearray(b'{"a": "\xff"}'),)], "v binary").select(F.col("v").cast("string").alias("t"))
    assert not broken.select(is_json_object("t")).first()[0]


def test_numbers_keep_their_digits(spark):
    row = spark.createDataFrame([('{"source": 1.10, "headline": "2.50", "body": null, "url": 1e3}',)], "t string")
    got = row.select(decode_json_fields("t", ARTICLE_SCHEMA).alias("a")).first().a
    assert (got.source, got.headline, got.body, got.url) == ("1.10", "2.50", None, "1e3")
    sent = {'{"count": 4.50}': "4.50", '{"count":"12"}': '"12"', '{"count": null}': "null", "{}": None,
            '{"count": 1, "count": 1e3}': "1e3", r'{"count": "a\"b"}': r'"a\"b"'}
    df = spark.createDataFrame([(t,) for t in sent], "t string")
    assert [r[0] for r in df.select(json_field_text("t", "count")).collect()] == list(sent.values())


def test_counts_are_truncated(spark):
    cases = {"3.9999999999": 3, "-2.9": -2, ".5": 0, "-.5": 0, "12": 12, "n/a": None, "1e3": 1000, "9" * 30: None}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert [r[0] for r in df.select(whole_number("t")).collect()] == list(cases.values())


def test_fetch_times_are_strict(spark):
    texts = ["2026-03-02T00:00:00Z", "2026-03-02T00:00:00+0530", "2026-03-02t00:00:00z", "2026-03-02T00:00:00+05:30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is not None for r in df.select(parse_fetched_at("t")).collect()] == [True, True, False, False]


def test_bounds(spark):
    same = spark.range(1).select(utc_instant("2026-03-05") == utc_instant("2026-03-05 00:00:00")).first()[0]
    assert same
    with pytest.raises(ValueError):
        utc_instant("soon")


def test_text_that_looks_like_an_object_is_none(spark):
    polls = spark.createDataFrame(
        [(1, '["{\\"headline\\": \\"h\\"}", {"headline": "h"}, null]'), (2, "[{}] junk"), (3, "[{'a': 1}]")],
        "poll_id long, payload string",
    )
    got = [(r.poll_id, r.is_object, r.headline) for r in scan_items(polls).orderBy("poll_id", "item_no").collect()]
    assert got == [(1, False, None), (1, True, "h"), (1, False, None)]


def test_only_the_messages_own_fields_count(spark):
    from tidemark.operators.articles import decode_articles
    from tidemark.operators.history import decode_counts, index_counts

    sent = {
        '{"count":3,"extra":{"count":9}}': ("3", 3),
        '{"extra":{"count":9},"count":"3.7"}': ('"3.7"', 3),
        '{"extra":{"count":9}}': (None, None),
        '{"count": [1,2]}': ("[1,2]", None),
        '{"count": {"n": 1.50}, "entity": "x"}': ('{"n": 1.50}', None),
        r'{"count": "12"}': (r'"12"', 12),
        '{"count": -4.50}': ("-4.50", -4),
        '{"count": null}': ("null", None),
    }
    log = spark.createDataFrame(
        [(1, i, bytearray(t.encode())) for i, t in enumerate(sent)], "part_no int, log_offset long, value binary"
    ).withColumn("log_ts", F.current_timestamp())
    rows = index_counts(decode_counts(log)).orderBy("log_offset").collect()
    assert [(r.count_text, r["count"]) for r in rows] == list(sent.values())

    article = '{"event_id":12,"headline":"2026","extra":{"event_id":99,"headline":5,"url":1.50},"url":1.10}'
    log = spark.createDataFrame([(1, 1, bytearray(article.encode()))], "part_no int, log_offset long, value binary")
    row = decode_articles(log).first()
    assert (row.event_id, row.headline, row.url, row.body) == ("12", "2026", "1.10", None)


def test_every_poll_is_scanned_or_rejected(spark):
    from tidemark.operators.ingest import feed_rejects, ingest_stats

    item = '{"headline":"h","url":"u","category":1.10,"summary":{"b":1,"a":1e3}}'
    payloads = {
        f"[{item}]": 1,
        '[{"headline":"h","headline":"i","url":"u","x":{"a":1,"a":2}}, 7]': 2,
        f'["{{}}", {item}, null, [1]]': 4,
        " [ ] ": 0,
        f"[{item}] junk": "bad_json",
        "[{'headline':'h'}]": "bad_json",
        f"{item} junk": "bad_json",
        f"[{item}": "bad_json",
        "": "bad_json",
        f"[{item}]]": "bad_json",
        '{"error":"limit"}': "not_array",
        "null": "not_array",
        '"[]"': "not_array",
        None: "no_payload",
    }
    polls = spark.createDataFrame(list(enumerate(payloads)), "poll_id long, payload string").withColumn(
        "polled_at", F.current_timestamp()
    )
    fetched = [r.fetched for r in ingest_stats(polls).orderBy("poll_id").collect()]
    assert fetched == [n if isinstance(n, int) else 0 for n in payloads.values()]
    rejected = {r.poll_id: r.reason for r in feed_rejects(polls).where("item_no IS NULL").collect()}
    assert rejected == {i: v for i, v in enumerate(payloads.values()) if isinstance(v, str)}
    rows = scan_items(polls).orderBy("poll_id", "item_no").collect()
    assert len(rows) == sum(fetched)
    assert (rows[0].category, rows[0].url) == ("1.10", "u") and rows[1].headline == "i"
    assert [r.is_object for r in rows] == [True, True, False, False, True, False, False]
