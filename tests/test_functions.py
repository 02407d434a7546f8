"""Column functions on small built rows: text clean-up, times, decoding and window laws."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import codec, text, times
from tidemark.operators import articles, extract, windows

WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0        　"
ALPHABET = st.sampled_from(list("abcXYZéÉßüÜ0123456789&'.-_#") + list(WS) + ["漢", "😀", "ǆ"])


def _one(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_normalize_entity_examples(spark):
    cases = {
        "IBM": "Ibm",
        "éCOLE normale": "École Normale",
        "U.S.": "U.S.",
        "AT&T": "At&T",
        "McDonald's": "Mcdonald'S",
        "coca-cola": "Coca-Cola",
        "3m": "3M",
        " new\n york ": "New York",
        "  ": "",
        None: "",
    }
    got = _one(spark, list(cases), text.normalize_entity)
    assert got == list(cases.values())


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=200, max_size=200))
def test_normalize_entity_matches_python(spark, values):
    got = _one(spark, values, text.normalize_entity)
    want = [" ".join(v.split()).title() if v.split() else "" for v in values]
    assert got == want


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=200, max_size=200))
def test_strip_text_matches_python(spark, values):
    got = _one(spark, values, text.strip_text)
    assert got == [(v or "").strip() for v in values]
    again = _one(spark, got, text.strip_text)
    assert again == got


def test_fetch_time_parsing(spark):
    cases = {
        "2024-01-01T00:00:10Z": dt.datetime(2024, 1, 1, 0, 0, 10),
        "2024-01-01T00:00:10+05": dt.datetime(2023, 12, 31, 19, 0, 10),
        "2024-01-01T00:00:10+0530": dt.datetime(2023, 12, 31, 18, 30, 10),
        "2024-01-01T00:00:10-0100": dt.datetime(2024, 1, 1, 1, 0, 10),
        "2024-01-01T00:00:10+00:00": None,
        "2024-01-01T00:00:10.5Z": None,
        "2024-01-01 00:00:10": None,
        "2024-02-30T00:00:10Z": None,
        "": None,
        None: None,
    }
    got = _one(spark, list(cases), times.parse_fetched_at)
    assert got == list(cases.values())


def test_trigger_time_parsing_ignores_session_zone(spark):
    cases = {
        "2024-01-01 00:20:36.604": dt.datetime(2024, 1, 1, 0, 20, 36, 604000),
        "2024-01-01 00:20:36.6": dt.datetime(2024, 1, 1, 0, 20, 36, 600000),
        "2024-01-01 00:20:36": dt.datetime(2024, 1, 1, 0, 20, 36),
        "2024-01-01T00:20:36Z": dt.datetime(2024, 1, 1, 0, 20, 36),
        "2024-01-01T23:30:00-02:00": dt.datetime(2024, 1, 2, 1, 30),
        "not a time": None,
        "2024-01-01": None,
    }
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(v,) for v in cases], "s string")
            out = df.select(
                times.utc_format(times.parse_trigger_time("s"), "yyyy-MM-dd HH:mm:ss.SSS").alias("t"),
                times.index_day(times.parse_trigger_time("s")).alias("d"),
            ).collect()
            want = [v.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3] if v else None for v in cases.values()]
            assert [r.t for r in out] == want, zone
            assert out[4].d == "2024.01.02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_wire_formats(spark):
    df = spark.createDataFrame([("2026-03-02 00:04:33.987654Z",), ("2026-03-02 00:04:30Z",)], "s string").select(
        F.to_timestamp("s").alias("ts")
    )
    rows = df.select(times.fetch_time_text("ts").alias("f"), times.utc_count_time_text("ts").alias("c")).collect()
    assert [(r.f, r.c) for r in rows] == [
        ("2026-03-02T00:04:33Z", "2026-03-02 00:04:33.987654"),
        ("2026-03-02T00:04:30Z", "2026-03-02 00:04:30"),
    ]


def test_whole_numbers(spark):
    cases = {"12": 12, "3.7": 3, "-3.7": -3, "4.5": 4, "n/a": None, "true": None, None: None, "1000.0": 1000, "1e3": 1000}
    assert _one(spark, list(cases), codec.whole_number) == list(cases.values())


def test_decoding_rules(spark):
    # Made-up article messages for the test.
    values = [
        None, "", "   ", "{bad", "null", "{}", "[{\"event_id\": \"x\"}]",
        '{"event_id": "e1", "fetched_at": "2024-01-01T00:00:10Z", "extra": 1}',
        '{"event_id": 7, "headline": {"a": 1}, "fetched_at": "2024-01-01T00:00:10Z"}',
    ]
    log = spark.createDataFrame(
        [(i, 0, v.encode() if v is not None else None) for i, v in enumerate(values)],
        "log_offset long, part_no int, value binary",
    )
    dec = {r.log_offset: r for r in articles.decode_articles(log).collect()}
    assert sorted(dec) == [3, 4, 5, 6, 7, 8]
    assert all(dec[i].event_id is None for i in (3, 4, 5, 6))
    assert dec[7].event_id == "e1"
    assert dec[8].event_id == "7" and dec[8].headline == '{"a":1}'
    reasons = {r.log_offset: r.reason for r in articles.quarantine(log).collect()}
    assert reasons == {0: "empty", 1: "empty", 2: "empty", 3: "malformed", 4: "malformed", 5: "missing_field",
                       6: "malformed", 7: "missing_field", 8: "missing_field"}


def test_content_and_bound(spark):
    rows = [("H", None), (None, "B"), (None, None), ("H", "  body  "), ("x" * 990, "é" * 20 + "😀" * 5)]
    df = spark.createDataFrame(rows, "headline string, body string")
    out = df.select(articles.content().alias("c")).select("c", articles.bounded_text("c").alias("b")).collect()
    assert [r.c for r in out[:4]] == ["H ", "B", "", "H   body  "]
    assert out[2].b is None
    assert len(out[4].b) == 1000 and out[4].c.startswith(out[4].b)


def test_window_counts_sum_to_twice_the_mentions(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(seconds=17 * i), f"N{i % 7}", "ORG") for i in range(500)]
    ments = spark.createDataFrame(rows, "fetched_at_ts timestamp, entity string, entity_type string")
    counts = windows.windowed_counts(ments)
    assert counts.agg(F.sum("count")).first()[0] == 1000
    tumbling = windows.windowed_counts(ments, size="2 minutes", slide="2 minutes")
    assert tumbling.agg(F.sum("count")).first()[0] == 500
    hours = windows.windowed_counts(ments, size="2 hours", slide="1 hour")
    assert hours.agg(F.sum("count")).first()[0] == 1000


def test_name_lists_keep_first_position_and_both_types(spark):
    spans = spark.createDataFrame(
        [("e", 2, "Acme", "PRODUCT"), ("e", 0, "acme", "ORG"), ("e", 1, "ACME", "ORG"), ("e", 3, "Tuesday", "DATE"),
         ("e", 4, " ", "ORG"), ("f", 0, "Tuesday", "DATE"), ("e", 0, "acme", "ORG")],
        "event_id string, span_no int, span_text string, label string",
    )
    got = {r.event_id: [(x.entity, x.entity_type) for x in r.entities] for r in extract.entity_lists(spans).collect()}
    assert got == {"e": [("Acme", "ORG"), ("Acme", "PRODUCT")], "f": []}


def test_counts_do_not_depend_on_partitioning(spark, small):
    from tidemark.plans import entities

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = entities.windowed_counts(spark, small).collect()
            results.append(sorted(tuple(r) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
