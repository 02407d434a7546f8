"""Equivalent SQL (DuckDB dialect) for the feed jobs."""

from tidemark.plans.entities_sql import WS_RE2

FEED_ITEMS_CTE = f"""
polls AS (
  SELECT poll_id, polled_at, payload,
         CASE WHEN json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'ARRAY'
              THEN payload END AS arr
  FROM feed_polls
),
elements AS (
  SELECT poll_id, polled_at, json_extract(arr, '$[*]') AS l FROM polls WHERE arr IS NOT NULL
),
raw_items AS (
  SELECT poll_id, polled_at, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS item_no, unnest(l) AS item
  FROM elements
),
feed_items AS (
  SELECT poll_id, polled_at, item_no, coalesce(json_type(item) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(item) = 'OBJECT' THEN json_extract_string(item, '$.headline') END AS headline,
         CASE WHEN json_type(item) = 'OBJECT' THEN json_extract_string(item, '$.url') END AS url,
         CASE WHEN json_type(item) = 'OBJECT' THEN json_extract_string(item, '$.summary') END AS summary,
         CASE WHEN json_type(item) = 'OBJECT' THEN json_extract_string(item, '$.category') END AS category
  FROM raw_items
),
stripped_items AS (
  SELECT *,
         regexp_replace(coalesce(headline, ''), '^{WS_RE2}+|{WS_RE2}+$', '', 'g') AS s_headline,
         regexp_replace(coalesce(url, ''), '^{WS_RE2}+|{WS_RE2}+$', '', 'g') AS s_url,
         regexp_replace(coalesce(summary, ''), '^{WS_RE2}+|{WS_RE2}+$', '', 'g') AS s_summary,
         regexp_replace(coalesce(category, ''), '^{WS_RE2}+|{WS_RE2}+$', '', 'g') AS s_category
  FROM feed_items
)"""

FEED_SCAN_SQL = f"""WITH {FEED_ITEMS_CTE.strip()}
SELECT poll_id, item_no, is_object, headline, url, summary, category FROM feed_items"""

REQUIRE_FIELDS_SQL = f"""WITH {FEED_ITEMS_CTE.strip()}
SELECT poll_id, item_no, headline, url FROM stripped_items
WHERE is_object AND s_headline <> '' AND s_url <> ''"""

STRIP_TEXT_SQL = f"""WITH {FEED_ITEMS_CTE.strip()}
SELECT poll_id, item_no, s_headline AS headline, s_url AS url, s_summary AS summary, s_category AS category
FROM stripped_items WHERE is_object"""

NORMALIZE_ARTICLES_SQL = f"""WITH {FEED_ITEMS_CTE.strip()}
SELECT poll_id, item_no, 'finnhub' AS source,
       strftime(polled_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS fetched_at,
       s_headline AS headline, nullif(summary, '') AS body, s_url AS url,
       CASE WHEN s_category = '' THEN 'general' ELSE s_category END AS category
FROM stripped_items WHERE is_object AND s_headline <> '' AND s_url <> ''"""

STAMP_FETCH_TIME_SQL = """SELECT poll_id, strftime(polled_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS fetched_at
FROM feed_polls"""

INGEST_STATS_SQL = f"""WITH {FEED_ITEMS_CTE.strip()}
SELECT p.poll_id, p.polled_at,
       coalesce(s.fetched, 0) AS fetched, coalesce(s.published, 0) AS published
FROM feed_polls p LEFT JOIN (
  SELECT poll_id, count(*) AS fetched,
         count(*) FILTER (WHERE is_object AND s_headline <> '' AND s_url <> '') AS published
  FROM stripped_items GROUP BY poll_id
) s ON p.poll_id = s.poll_id"""

FEED_ITEM_REJECTS_SQL = f"""WITH {FEED_ITEMS_CTE.strip()}
SELECT poll_id, CAST(NULL AS INTEGER) AS item_no,
       CASE WHEN payload IS NULL THEN 'no_payload' WHEN json_valid(payload) THEN 'not_array' ELSE 'bad_json' END AS reason
FROM polls WHERE arr IS NULL
UNION ALL
SELECT poll_id, item_no,
       CASE WHEN NOT is_object THEN 'not_object' WHEN s_headline = '' THEN 'missing_headline' ELSE 'missing_url' END
FROM stripped_items WHERE NOT (is_object AND s_headline <> '' AND s_url <> '')"""
