"""Entity jobs against equivalent SQL over the small and medium tables."""

import pytest

from tidemark.plans import entities, entities_sql

from sqlcheck import assert_same, duck

CASES = [
    ("normalize_entity", entities.normalize_entity, entities_sql.NORMALIZE_ENTITY_SQL),
    ("filter_entity_types", entities.filter_entity_types, entities_sql.FILTER_ENTITY_TYPES_SQL),
    ("distinct_entities", entities.distinct_entities, entities_sql.DISTINCT_ENTITIES_SQL),
    ("recorded_span_extraction", entities.recorded_span_extraction, entities_sql.RECORDED_SPAN_EXTRACTION_SQL),
    ("explode_mentions", entities.explode_mentions, entities_sql.EXPLODE_MENTIONS_SQL),
    ("sliding_windows", entities.sliding_windows, entities_sql.SLIDING_WINDOWS_SQL),
    ("windowed_counts", entities.windowed_counts, entities_sql.WINDOWED_COUNTS_SQL),
    ("entity_leaderboard_batch", entities.entity_leaderboard_batch, entities_sql.ENTITY_LEADERBOARD_BATCH_SQL),
    ("true_entity_totals", entities.true_entity_totals, entities_sql.TRUE_ENTITY_TOTALS_SQL),
    ("entity_first_seen", entities.entity_first_seen, entities_sql.ENTITY_FIRST_SEEN_SQL),
    ("ambiguous_entity_types", entities.ambiguous_entity_types, entities_sql.AMBIGUOUS_ENTITY_TYPES_SQL),
    ("category_entity_mix", entities.category_entity_mix, entities_sql.CATEGORY_ENTITY_MIX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, medium, name, job, sql):
    assert_same(job(spark, medium), duck(medium), sql)
