"""Equivalent SQL (DuckDB dialect) for the count-log and count-history jobs."""

# Count messages that are JSON objects, fields as text.
DECODED_COUNTS_CTE = r"""
raw_counts AS (
  SELECT part_no, log_offset, log_ts AT TIME ZONE 'UTC' AS log_ts, decode(value) AS txt FROM count_log
),
decoded_counts AS (
  SELECT part_no, log_offset, log_ts,
         json_extract_string(txt, '$.window_start') AS window_start,
         json_extract_string(txt, '$.window_end') AS window_end,
         json_extract_string(txt, '$.entity') AS entity,
         json_extract_string(txt, '$.entity_type') AS entity_type,
         json_extract_string(txt, '$.trigger_at') AS trigger_at,
         json_extract_string(txt, '$.count') AS count_raw,
         CAST(json_extract(txt, '$.count') AS VARCHAR) AS count_text
  FROM raw_counts
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
)"""

INDEXED_COUNTS_CTE = DECODED_COUNTS_CTE + r""",
indexed_counts AS (
  SELECT *, strftime(indexed_ts, '%Y.%m.%d') AS day FROM (
    SELECT *,
      CASE WHEN regexp_full_match(trim(count_raw), '[+-]?(\d+\.?\d*|\.\d+)')
           THEN TRY_CAST(trunc(TRY_CAST(trim(count_raw) AS DECIMAL(38, 9))) AS BIGINT) END AS count,
      coalesce(
        CASE WHEN regexp_full_match(trigger_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
               THEN TRY_CAST(trigger_at AS TIMESTAMP)
             WHEN regexp_full_match(trigger_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)')
               THEN TRY_CAST(trigger_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END,
        log_ts) AS indexed_ts
    FROM decoded_counts
  )
)"""

COUNTS_SOURCE_SQL = f"""WITH {DECODED_COUNTS_CTE.strip()}
SELECT part_no, log_offset, window_start, window_end, entity, entity_type, count_text, trigger_at
FROM decoded_counts"""

COERCE_COUNT_SQL = f"""WITH {INDEXED_COUNTS_CTE.strip()}
SELECT part_no, log_offset, count FROM indexed_counts"""

PARSE_TRIGGER_TIME_SQL = f"""WITH {INDEXED_COUNTS_CTE.strip()}
SELECT part_no, log_offset, trigger_at, indexed_ts FROM indexed_counts"""

INDEX_DAY_SQL = f"""WITH {INDEXED_COUNTS_CTE.strip()}
SELECT part_no, log_offset, indexed_ts, day, 'entity-counts-' || day AS index_name FROM indexed_counts"""

COUNT_INDEXING_SQL = f"""WITH {INDEXED_COUNTS_CTE.strip()}
SELECT window_start, window_end, entity, entity_type, count, trigger_at, indexed_ts, day FROM indexed_counts"""

COUNT_HISTORY_UPSERT_SQL = f"""WITH {INDEXED_COUNTS_CTE.strip()}
SELECT window_start, window_end, entity, entity_type,
       arg_max(count, (indexed_ts, part_no, log_offset)) AS count,
       arg_max(trigger_at, (indexed_ts, part_no, log_offset)) AS trigger_at,
       max(indexed_ts) AS indexed_ts,
       count(*) AS versions
FROM indexed_counts
GROUP BY window_start, window_end, entity, entity_type"""

INDEX_SCAN_SQL = r"""SELECT doc_id, regexp_extract(index_name, '(\d{4}\.\d{2}\.\d{2})$', 1) AS day,
       indexed_ts, entity, entity_type, count
FROM count_index"""

TIME_RANGE_FILTER_SQL = """SELECT doc_id, indexed_ts, entity, entity_type, count FROM count_index"""

INDEX_DEDUP_SQL = """SELECT window_start, window_end, entity, entity_type, doc_id, count, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, window_end, entity, entity_type
                               ORDER BY indexed_ts DESC, count DESC NULLS LAST, doc_id ASC) AS rn,
            count(*) OVER (PARTITION BY window_start, window_end, entity, entity_type) AS copies
  FROM count_index
) WHERE rn = 1"""

ENCODE_COUNTS_SQL = """SELECT doc_id, 'entity-counts' AS topic,
  '{' || array_to_string(list_filter([
      CASE WHEN window_start IS NOT NULL THEN '"window_start":' || to_json(window_start) END,
      CASE WHEN window_end IS NOT NULL THEN '"window_end":' || to_json(window_end) END,
      CASE WHEN entity IS NOT NULL THEN '"entity":' || to_json(entity) END,
      CASE WHEN entity_type IS NOT NULL THEN '"entity_type":' || to_json(entity_type) END,
      CASE WHEN count IS NOT NULL THEN '"count":' || CAST(count AS VARCHAR) END,
      CASE WHEN trigger_at IS NOT NULL THEN '"trigger_at":' || to_json(trigger_at) END
  ], lambda x: x IS NOT NULL), ',') || '}' AS value
FROM count_index"""

ENTITY_TOTALS_SQL = """SELECT entity, CAST(coalesce(sum(count), 0) AS BIGINT) AS total
FROM count_index WHERE entity IS NOT NULL GROUP BY entity"""

TOP_ENTITIES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY total DESC, entity) AS INTEGER) AS rank, entity, total
FROM ({ENTITY_TOTALS_SQL}) ORDER BY total DESC, entity LIMIT 10"""

TOP_ENTITIES_REPORT_SQL = TOP_ENTITIES_SQL

TOP_ENTITIES_BY_TYPE_SQL = """SELECT entity_type, rank, entity, total FROM (
  SELECT entity_type, entity, total,
         CAST(row_number() OVER (PARTITION BY entity_type ORDER BY total DESC, entity) AS INTEGER) AS rank
  FROM (SELECT entity_type, entity, CAST(coalesce(sum(count), 0) AS BIGINT) AS total
        FROM count_index WHERE entity IS NOT NULL AND entity_type IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10"""

ENTITY_TYPE_TOTALS_SQL = """SELECT entity_type, CAST(coalesce(sum(count), 0) AS BIGINT) AS total,
       count(*) AS documents, count(DISTINCT entity) AS names
FROM count_index GROUP BY entity_type"""

DAILY_ENTITY_TREND_SQL = r"""SELECT regexp_extract(index_name, '(\d{4}\.\d{2}\.\d{2})$', 1) AS day, entity,
       CAST(coalesce(sum(count), 0) AS BIGINT) AS total, count(*) AS documents
FROM count_index WHERE entity IS NOT NULL GROUP BY ALL"""

ENTITY_SURGE_SQL = r"""WITH once AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, window_end, entity, entity_type
                               ORDER BY indexed_ts DESC, count DESC NULLS LAST, doc_id ASC) AS rn
  FROM count_index
),
daily AS (
  SELECT translate(left(window_start, 10), '-', '.') AS day, entity,
         CAST(coalesce(sum(count), 0) AS BIGINT) AS total
  FROM once WHERE rn = 1 AND entity IS NOT NULL GROUP BY ALL
),
based AS (
  SELECT d.day, d.entity, d.total,
         coalesce((SELECT sum(p.total) FROM daily p
                   WHERE p.entity = d.entity
                     AND strptime(p.day, '%Y.%m.%d') >= strptime(d.day, '%Y.%m.%d') - INTERVAL 7 DAY
                     AND strptime(p.day, '%Y.%m.%d') < strptime(d.day, '%Y.%m.%d')), 0) / 7.0 AS baseline
  FROM daily d
)
SELECT day, entity, total, baseline, CASE WHEN baseline > 0 THEN total / baseline END AS ratio
FROM based
WHERE strptime(day, '%Y.%m.%d') >= (SELECT min(strptime(day, '%Y.%m.%d')) FROM daily) + INTERVAL 7 DAY
  AND total >= 5 AND (baseline = 0 OR total >= 3.0 * baseline)"""
