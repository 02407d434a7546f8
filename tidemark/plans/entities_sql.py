"""Equivalent SQL (DuckDB dialect) for the entity jobs, used by the tests to cross-check them.

Each constant is one query over views named after the tables
(``article_log``, ``recognized_spans``, ...). The shared CTE fragments spell
out the same record rules as the Spark jobs, written independently in SQL.
"""

# White space as Python's str.isspace() sees it, as an RE2 character class.
WS_RE2 = r"[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Timed articles: JSON-object messages whose fetch time matches the strict pattern.
TIMED_ARTICLES_CTE = rf"""
raw_articles AS (
  SELECT part_no, log_offset, log_ts, decode(value) AS txt FROM article_log
),
decoded_articles AS (
  SELECT part_no, log_offset, log_ts,
         json_extract_string(txt, '$.event_id') AS event_id,
         json_extract_string(txt, '$.source') AS source,
         json_extract_string(txt, '$.fetched_at') AS fetched_at,
         json_extract_string(txt, '$.headline') AS headline,
         json_extract_string(txt, '$.body') AS body,
         json_extract_string(txt, '$.url') AS url,
         json_extract_string(txt, '$.category') AS category
  FROM raw_articles
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
),
timed_articles AS (
  SELECT * FROM (
    SELECT *,
      CASE WHEN regexp_full_match(fetched_at, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(Z|[+-]\d{{2}}|[+-]\d{{4}})')
      THEN try_strptime(substr(fetched_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
           - CASE WHEN substr(fetched_at, 20, 1) = 'Z' THEN to_minutes(0)
                  ELSE to_minutes((CASE WHEN substr(fetched_at, 20, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr(fetched_at, 21, 2) AS INTEGER) * 60
                          + coalesce(TRY_CAST(nullif(substr(fetched_at, 23, 2), '') AS INTEGER), 0)))
             END
      END AS fetched_at_ts
    FROM decoded_articles
  ) WHERE fetched_at_ts IS NOT NULL
)"""

# Spans with normalized names: white-space runs to one space, trimmed, title-cased.
NORMALIZED_SPANS_CTE = rf"""
collapsed_spans AS (
  SELECT event_id, span_no, label,
         trim(regexp_replace(coalesce(span_text, ''), '{WS_RE2}+', ' ', 'g')) AS c
  FROM recognized_spans
),
normalized_spans AS (
  SELECT event_id, span_no, label,
         array_to_string(list_transform(range(1, length(c) + 1), lambda i:
           CASE WHEN i = 1 OR upper(substr(c, i - 1, 1)) = lower(substr(c, i - 1, 1))
                THEN upper(substr(c, i, 1)) ELSE lower(substr(c, i, 1)) END), '') AS entity
  FROM collapsed_spans
)"""

# Distinct (name, type) per event with its first span position.
EVENT_NAMES_CTE = """
event_names AS (
  SELECT event_id, entity, label AS entity_type, min(span_no) AS pos
  FROM normalized_spans
  WHERE label IN ('ORG', 'PERSON', 'GPE', 'PRODUCT') AND entity <> ''
  GROUP BY event_id, entity, label
)"""

MENTIONS_CTE = f"""{TIMED_ARTICLES_CTE},{NORMALIZED_SPANS_CTE},{EVENT_NAMES_CTE},
mentions AS (
  SELECT t.part_no, t.log_offset, t.log_ts AT TIME ZONE 'UTC' AS log_ts, t.fetched_at_ts, t.event_id, n.entity, n.entity_type
  FROM timed_articles t JOIN event_names n ON t.event_id = n.event_id
)"""

WINDOW_COUNTS_CTE = f"""{MENTIONS_CTE},
window_counts AS (
  SELECT date_trunc('minute', fetched_at_ts) - to_minutes(r.i) AS window_start,
         date_trunc('minute', fetched_at_ts) - to_minutes(r.i) + INTERVAL 2 MINUTE AS window_end,
         entity, entity_type, count(*) AS count
  FROM mentions, range(2) AS r(i)
  GROUP BY ALL
)"""

NORMALIZE_ENTITY_SQL = f"""WITH {NORMALIZED_SPANS_CTE.strip()}
SELECT event_id, span_no, entity FROM normalized_spans"""

FILTER_ENTITY_TYPES_SQL = f"""WITH {NORMALIZED_SPANS_CTE.strip()}
SELECT event_id, span_no, entity, label AS entity_type FROM normalized_spans
WHERE label IN ('ORG', 'PERSON', 'GPE', 'PRODUCT') AND entity <> ''"""

DISTINCT_ENTITIES_SQL = f"""WITH {NORMALIZED_SPANS_CTE.strip()},{EVENT_NAMES_CTE}
SELECT e.event_id,
       coalesce(list(struct_pack(entity := n.entity, entity_type := n.entity_type) ORDER BY n.pos)
                FILTER (WHERE n.entity IS NOT NULL), []) AS entities
FROM (SELECT DISTINCT event_id FROM recognized_spans) e
LEFT JOIN event_names n ON e.event_id = n.event_id
GROUP BY e.event_id"""

RECORDED_SPAN_EXTRACTION_SQL = f"""WITH {TIMED_ARTICLES_CTE.strip()},{NORMALIZED_SPANS_CTE},{EVENT_NAMES_CTE}
SELECT t.part_no, t.log_offset, t.event_id,
       coalesce(list(struct_pack(entity := n.entity, entity_type := n.entity_type) ORDER BY n.pos)
                FILTER (WHERE n.entity IS NOT NULL), []) AS entities
FROM (SELECT part_no, log_offset, event_id, row_number() OVER () AS rid FROM timed_articles) t
LEFT JOIN event_names n ON t.event_id = n.event_id
GROUP BY t.rid, t.part_no, t.log_offset, t.event_id"""

EXPLODE_MENTIONS_SQL = f"""WITH {MENTIONS_CTE.strip()}
SELECT part_no, log_offset, fetched_at_ts, entity, entity_type FROM mentions"""

SLIDING_WINDOWS_SQL = f"""WITH {MENTIONS_CTE.strip()}
SELECT part_no, log_offset, entity, entity_type,
       date_trunc('minute', fetched_at_ts) - to_minutes(r.i) AS window_start,
       date_trunc('minute', fetched_at_ts) - to_minutes(r.i) + INTERVAL 2 MINUTE AS window_end
FROM mentions, range(2) AS r(i)"""

WINDOWED_COUNTS_SQL = f"""WITH {WINDOW_COUNTS_CTE.strip()}
SELECT window_start, window_end, entity, entity_type, count FROM window_counts"""

ENTITY_LEADERBOARD_BATCH_SQL = f"""WITH {WINDOW_COUNTS_CTE.strip()},
totals AS (SELECT entity, sum(count) AS total FROM window_counts GROUP BY entity)
SELECT CAST(row_number() OVER (ORDER BY total DESC, entity) AS INTEGER) AS rank, entity, CAST(total AS BIGINT) AS total
FROM totals ORDER BY total DESC, entity LIMIT 10"""

TRUE_ENTITY_TOTALS_SQL = f"""WITH {MENTIONS_CTE.strip()},
per_record AS (
  SELECT part_no, log_offset, entity, max(copies) AS copies FROM (
    SELECT part_no, log_offset, entity, entity_type, count(*) AS copies FROM mentions GROUP BY ALL
  ) GROUP BY ALL
),
totals AS (SELECT entity, CAST(sum(copies) AS BIGINT) AS mentions FROM per_record GROUP BY entity)
SELECT entity, mentions, CAST(row_number() OVER (ORDER BY mentions DESC, entity) AS INTEGER) AS rank FROM totals"""

ENTITY_FIRST_SEEN_SQL = f"""WITH {MENTIONS_CTE.strip()}
SELECT entity, entity_type, min(fetched_at_ts) AS first_seen, max(fetched_at_ts) AS last_seen,
       count(*) AS articles, count(DISTINCT event_id) AS event_ids
FROM mentions GROUP BY entity, entity_type"""

AMBIGUOUS_ENTITY_TYPES_SQL = f"""WITH {MENTIONS_CTE.strip()},
per_type AS (SELECT entity, entity_type, count(*) AS mentions FROM mentions GROUP BY ALL)
SELECT entity, entity_type, mentions FROM per_type
WHERE entity IN (SELECT entity FROM per_type GROUP BY entity HAVING count(*) > 1)"""

CATEGORY_ENTITY_MIX_SQL = f"""WITH {TIMED_ARTICLES_CTE.strip()},{NORMALIZED_SPANS_CTE},{EVENT_NAMES_CTE}
SELECT t.category, n.entity_type, count(*) AS mentions, count(DISTINCT n.entity) AS names
FROM timed_articles t JOIN event_names n ON t.event_id = n.event_id
GROUP BY t.category, n.entity_type"""
