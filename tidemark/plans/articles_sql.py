"""Equivalent SQL (DuckDB dialect) for the article-log jobs."""

from tidemark.plans.entities_sql import TIMED_ARTICLES_CTE, WS_RE2

DECODE_ARTICLES_SQL = rf"""WITH raw AS (
  SELECT part_no, log_offset, decode(value) AS txt FROM article_log
),
kept AS (
  SELECT part_no, log_offset, txt,
         CASE WHEN json_valid(txt) AND json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT' THEN txt END AS obj
  FROM raw WHERE txt IS NOT NULL AND NOT regexp_full_match(txt, '{WS_RE2}*')
)
SELECT part_no, log_offset,
       json_extract_string(obj, '$.event_id') AS event_id,
       json_extract_string(obj, '$.source') AS source,
       json_extract_string(obj, '$.fetched_at') AS fetched_at,
       json_extract_string(obj, '$.headline') AS headline,
       json_extract_string(obj, '$.body') AS body,
       json_extract_string(obj, '$.url') AS url,
       json_extract_string(obj, '$.category') AS category
FROM kept"""

PARSE_EVENT_TIME_SQL = f"""WITH {TIMED_ARTICLES_CTE.strip()}
SELECT part_no, log_offset, event_id, fetched_at, fetched_at_ts FROM timed_articles"""

CONTENT_CTE = f"""{TIMED_ARTICLES_CTE},
contents AS (
  SELECT part_no, log_offset, event_id,
         CASE WHEN headline IS NULL THEN coalesce(body, '') ELSE headline || ' ' || coalesce(body, '') END AS content
  FROM timed_articles
)"""

BUILD_CONTENT_SQL = f"""WITH {CONTENT_CTE.strip()}
SELECT part_no, log_offset, event_id, content FROM contents"""

BOUND_TEXT_SQL = f"""WITH {CONTENT_CTE.strip()}
SELECT part_no, log_offset, event_id,
       CASE WHEN regexp_full_match(content, '{WS_RE2}*') THEN NULL ELSE substr(content, 1, 1000) END AS bounded
FROM contents"""

ARTICLE_QUARANTINE_SQL = rf"""WITH raw AS (
  SELECT part_no, log_offset, decode(value) AS txt FROM article_log
),
checked AS (
  SELECT part_no, log_offset, txt,
         txt IS NULL OR regexp_full_match(txt, '{WS_RE2}*') AS is_empty,
         CASE WHEN json_valid(txt) AND json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT' THEN txt END AS obj
  FROM raw
),
fields AS (
  SELECT *,
         obj IS NOT NULL AS is_obj,
         json_extract_string(obj, '$.event_id') AS event_id, json_extract_string(obj, '$.source') AS source,
         json_extract_string(obj, '$.fetched_at') AS fetched_at, json_extract_string(obj, '$.headline') AS headline,
         json_extract_string(obj, '$.url') AS url
  FROM checked
)
SELECT part_no, log_offset,
       CASE WHEN is_empty THEN 'empty'
            WHEN NOT is_obj THEN 'malformed'
            WHEN event_id IS NULL OR source IS NULL OR fetched_at IS NULL OR headline IS NULL OR url IS NULL
              THEN 'missing_field'
            WHEN NOT regexp_full_match(fetched_at, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(Z|[+-]\d{{2}}|[+-]\d{{4}})')
                 OR try_strptime(substr(fetched_at, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL
              THEN 'bad_time'
       END AS reason,
       txt AS raw
FROM fields"""

REDELIVERY_DEDUP_SQL = f"""WITH {TIMED_ARTICLES_CTE.strip()}
SELECT event_id,
       arg_min(part_no, (log_ts, part_no, log_offset)) AS part_no,
       arg_min(log_offset, (log_ts, part_no, log_offset)) AS log_offset,
       count(*) AS copies
FROM timed_articles WHERE event_id IS NOT NULL GROUP BY event_id"""

STORY_PERSISTENCE_SQL = f"""WITH {TIMED_ARTICLES_CTE.strip()}
SELECT url, count(*) AS events, count(DISTINCT event_id) AS event_ids,
       min(fetched_at_ts) AS first_seen, max(fetched_at_ts) AS last_seen,
       CAST(floor(epoch_us(max(fetched_at_ts)) / 1e6 - epoch_us(min(fetched_at_ts)) / 1e6) AS BIGINT) AS dwell_seconds
FROM timed_articles WHERE url IS NOT NULL GROUP BY url"""

ARTICLE_SINK_SQL = """WITH raw AS (
  SELECT part_no, log_offset, decode(value) AS txt FROM article_log
)
SELECT part_no, log_offset,
  '{"event_id":' || coalesce(to_json(json_extract_string(txt, '$.event_id')), 'null')
  || ',"source":' || coalesce(to_json(json_extract_string(txt, '$.source')), 'null')
  || ',"fetched_at":' || coalesce(to_json(json_extract_string(txt, '$.fetched_at')), 'null')
  || ',"headline":' || coalesce(to_json(json_extract_string(txt, '$.headline')), 'null')
  || ',"body":' || coalesce(to_json(json_extract_string(txt, '$.body')), 'null')
  || ',"url":' || coalesce(to_json(json_extract_string(txt, '$.url')), 'null')
  || ',"category":' || coalesce(to_json(json_extract_string(txt, '$.category')), 'null') || '}' AS value
FROM raw WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'"""

PUBLISH_DELAY_PROFILE_SQL = f"""WITH {TIMED_ARTICLES_CTE.strip()}
SELECT date_trunc('hour', fetched_at_ts) AS hour, part_no, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(log_ts AT TIME ZONE 'UTC') - epoch_us(fetched_at_ts) > 120000000) AS late_records,
       CAST(trunc(max(epoch_us(log_ts AT TIME ZONE 'UTC') - epoch_us(fetched_at_ts)) / 1e6) AS BIGINT) AS max_delay_s
FROM timed_articles GROUP BY ALL"""
