"""Count-log and count-history jobs against equivalent SQL."""

import pytest

from tidemark.plans import history, history_sql

from sqlcheck import assert_same, duck

CASES = [
    ("counts_source", history.counts_source, history_sql.COUNTS_SOURCE_SQL),
    ("coerce_count", history.coerce_count, history_sql.COERCE_COUNT_SQL),
    ("parse_trigger_time", history.parse_trigger_time, history_sql.PARSE_TRIGGER_TIME_SQL),
    ("index_day", history.index_day, history_sql.INDEX_DAY_SQL),
    ("count_indexing", history.count_indexing, history_sql.COUNT_INDEXING_SQL),
    ("count_history_upsert", history.count_history_upsert, history_sql.COUNT_HISTORY_UPSERT_SQL),
    ("index_scan", history.index_scan, history_sql.INDEX_SCAN_SQL),
    ("time_range_filter", history.time_range_filter, history_sql.TIME_RANGE_FILTER_SQL),
    ("index_dedup", history.index_dedup, history_sql.INDEX_DEDUP_SQL),
    ("encode_counts", history.encode_counts, history_sql.ENCODE_COUNTS_SQL),
    ("entity_totals", history.entity_totals, history_sql.ENTITY_TOTALS_SQL),
    ("top_entities", history.top_entities, history_sql.TOP_ENTITIES_SQL),
    ("top_entities_report", history.top_entities_report, history_sql.TOP_ENTITIES_REPORT_SQL),
    ("top_entities_by_type", history.top_entities_by_type, history_sql.TOP_ENTITIES_BY_TYPE_SQL),
    ("entity_type_totals", history.entity_type_totals, history_sql.ENTITY_TYPE_TOTALS_SQL),
    ("daily_entity_trend", history.daily_entity_trend, history_sql.DAILY_ENTITY_TREND_SQL),
    ("entity_surge", history.entity_surge, history_sql.ENTITY_SURGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, medium, name, job, sql):
    assert_same(job(spark, medium), duck(medium), sql)


def test_time_range_keeps_half_open_range(spark, medium):
    start, end = "2026-03-05 00:00:00", "2026-03-07 12:00:00"
    got = history.time_range_filter(spark, medium, start=start, end=end)
    sql = (
        "SELECT doc_id, indexed_ts, entity, entity_type, count FROM count_index "
        f"WHERE indexed_ts >= TIMESTAMPTZ '{start}+00' AND indexed_ts < TIMESTAMPTZ '{end}+00'"
    )
    assert_same(got, duck(medium), sql)


def test_time_range_prunes_days_of_partitioned_history(spark, medium, scratch):
    import os

    from tidemark.operators.history import day_range_predicate

    path = os.path.join(scratch, "history-prune")
    idx = history.index_scan(spark, medium)
    idx.write.mode("overwrite").partitionBy("day").parquet(path)
    df = spark.read.parquet(path).where(day_range_predicate("day", "2026-03-05 00:00:00", "2026-03-06 00:00:00"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan
    days = {r.day for r in df.select("day").distinct().collect()}
    assert days <= {"2026.03.05", "2026.03.06"}


def test_time_range_reaches_the_scan(spark, medium):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = history.time_range_filter(spark, medium, start="2026-03-05 00:00:00", end="2026-03-06 00:00:00")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "GreaterThanOrEqual(index_name,entity-counts-2026.03.05)" in scan
    assert "LessThanOrEqual(index_name,entity-counts-2026.03.06)" in scan
    assert "ReadSchema: struct<doc_id:string,index_name:string,indexed_ts:timestamp,entity:string,entity_type:string,count:bigint>" in scan


def test_replays_never_overwrite(spark, medium, scratch):
    import os

    import pytest

    from tidemark.plans import entities
    from tidemark.streaming.history import write_replay

    base = os.path.join(scratch, "replays")
    counts = entities.article_replay(spark, medium)
    path = write_replay(counts, base, "run-1")
    assert spark.read.parquet(path).count() == counts.count()
    with pytest.raises(FileExistsError):
        write_replay(counts, base, "run-1")


def test_surge_uses_the_seven_days_before_with_missing_days_as_zero(spark, scratch):
    import datetime as dt
    import os

    from tidemark.plans import history as jobs

    rows, n = [], 0
    start = dt.datetime(2026, 3, 1, 12)
    # Made-up daily totals: X is flat then spikes; Y is flat; Z appears once after a quiet week.
    for day in range(8):
        for name, total in (("X", 20 if day == 7 else 2), ("Y", 3)):
            ts = start + dt.timedelta(days=day)
            # Stored again two days later, as a replay does.
            for stored in (ts, ts + dt.timedelta(days=2)):
                rows.append((f"d{n:05d}", stored, str(ts), str(ts), name, "ORG", total))
                n += 1
    ts = start + dt.timedelta(days=9)
    rows.append((f"d{n:05d}", ts, str(ts), str(ts), "Z", "ORG", 6))
    folder = os.path.join(scratch, "surge")
    spark.createDataFrame(rows, 
        "doc_id string, indexed_ts timestamp, window_start string, window_end string, entity string, "
        "entity_type string, count long",
    ).write.mode(
        "overwrite"
    ).parquet(os.path.join(folder, "count_index.parquet"))
    got = {(r.day, r.entity): (r.total, round(r.baseline, 4)) for r in jobs.entity_surge(spark, folder).collect()}
    assert got == {("2026.03.08", "X"): (20, 2.0), ("2026.03.10", "Z"): (6, 0.0)}
