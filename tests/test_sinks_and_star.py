"""Sinks read back, the isolated recognizer and the star-schema leaderboard."""

from tidemark.plans import entities, entities_sql, sinks

from sqlcheck import assert_same, duck, spark_rows


def test_daily_index_sink_reads_back_every_document(spark, medium):
    assert_same(sinks.daily_index_sink(spark, medium), duck(medium), sinks.DAILY_INDEX_SINK_SQL)


def test_article_source_stream_equals_the_log(spark, medium):
    got = sinks.article_source(spark, medium)
    want = spark.read.parquet(f"{medium}/article_log.parquet").select("part_no", "log_offset", "log_ts", "value")
    assert spark_rows(got) == spark_rows(want)


def test_extract_isolated_without_failures_equals_recorded_extraction(spark, medium):
    got = entities.extract_isolated(spark, medium)
    assert got.where("error IS NOT NULL").count() == 0
    assert_same(got.drop("error"), duck(medium), entities_sql.RECORDED_SPAN_EXTRACTION_SQL)


def test_extract_isolated_failure_touches_one_article_only(spark, medium):
    base = entities.extract_isolated(spark, medium).collect()
    by_pos = {(r.part_no, r.log_offset): r for r in base}
    victim = next(r.event_id for r in base if r.entities)
    got = entities.extract_isolated(spark, medium, fail_on=frozenset({victim})).collect()
    assert len(got) == len(base)
    for r in got:
        if r.event_id == victim:
            assert r.entities == [] and r.error
        else:
            assert r.error is None and r.entities == by_pos[(r.part_no, r.log_offset)].entities
