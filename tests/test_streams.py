"""Stream-semantics jobs against equivalent SQL."""

import pytest

from tidemark.plans import streams, streams_sql

from sqlcheck import assert_same, duck

CASES = [
    ("watermark", streams.watermark, streams_sql.WATERMARK_SQL),
    ("append_final_counts", streams.append_final_counts, streams_sql.APPEND_FINAL_COUNTS_SQL),
    ("checkpoint_resume", streams.checkpoint_resume, streams_sql.CHECKPOINT_RESUME_SQL),
    ("late_data", streams.late_data, streams_sql.LATE_DATA_SQL),
    ("running_counts", streams.running_counts, streams_sql.RUNNING_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, medium, name, job, sql):
    assert_same(job(spark, medium), duck(medium), sql)


def test_late_data_is_the_gap_between_all_windows_and_counted_ones(spark, medium):
    from tidemark.plans import entities

    total = entities.windowed_counts(spark, medium).groupBy().sum("count").first()[0]
    late = streams.late_data(spark, medium).groupBy().sum("late_mentions").first()[0] or 0
    assert late > 0
    assert late < total


def test_count_stream_in_one_batch(spark, medium):
    columns = ["window_start", "window_end", "entity", "entity_type", "count"]
    assert_same(streams.entity_count_stream(spark, medium), duck(medium), streams_sql.ENTITY_COUNT_STREAM_SQL, columns)
