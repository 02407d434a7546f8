"""Equivalent SQL (DuckDB dialect) for the leaderboard over assembled star-schema articles."""

ARTICLE_VIEW_LEADERBOARD_SQL = r"""WITH sizes AS (
  SELECT (SELECT count(*) FROM documents) AS n_docs, (SELECT count(*) FROM supplier) AS n_supp,
         (SELECT count(*) FROM part) AS n_part, (SELECT count(*) FROM customer) AS n_cust
),
keyed AS (
  SELECT row_number() OVER () AS article_id, e.ts, e.event_id % s.n_docs AS k, s.*
  FROM events e, sizes s
),
arts AS (
  SELECT a.article_id, a.ts,
         substr(CASE WHEN sp.s_name IS NULL OR p.p_name IS NULL OR c.c_name IS NULL OR n.n_name IS NULL
                     THEN coalesce(d.text, '')
                     ELSE sp.s_name || ' ships ' || p.p_name || ' to ' || c.c_name || ' in ' || n.n_name || ' ' || coalesce(d.text, '')
                END, 1, 1000) AS text
  FROM keyed a
  JOIN documents d ON d.doc_id = a.k
  LEFT JOIN supplier sp ON sp.s_suppkey = a.k % a.n_supp
  LEFT JOIN part p ON p.p_partkey = a.k % a.n_part
  LEFT JOIN customer c ON c.c_custkey = a.k % a.n_cust
  LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
),
pattern_names AS (
  SELECT DISTINCT article_id, ts, m AS raw, 'ORG' AS entity_type FROM arts, unnest(regexp_extract_all(text, 'Supplier#\d{9}')) t(m)
  UNION ALL
  SELECT DISTINCT article_id, ts, m, 'PERSON' FROM arts, unnest(regexp_extract_all(text, 'Customer#\d{9}')) t(m)
  UNION ALL
  SELECT DISTINCT article_id, ts, m, 'GPE' FROM arts, unnest(regexp_extract_all(text, 'NATION_\d+')) t(m)
),
product_candidates AS (
  SELECT a.article_id, a.ts, a.text, p.p_name
  FROM arts a JOIN (SELECT DISTINCT p_name FROM part WHERE p_name IS NOT NULL) p ON contains(a.text, p.p_name)
),
product_names AS (
  SELECT DISTINCT article_id, ts, p_name AS raw, 'PRODUCT' AS entity_type
  FROM product_candidates
  WHERE len(list_filter(range(1, length(text) - length(p_name) + 2), lambda i:
          substr(text, i, length(p_name)) = p_name
          AND (i = 1 OR NOT regexp_full_match(substr(text, i - 1, 1), '[\p{L}\p{N}_]'))
          AND (i + length(p_name) > length(text)
               OR NOT regexp_full_match(substr(text, i + length(p_name), 1), '[\p{L}\p{N}_]')))) > 0
),
names AS (
  SELECT article_id, ts, entity_type,
         array_to_string(list_transform(range(1, length(raw) + 1), lambda i:
           CASE WHEN i = 1 OR upper(substr(raw, i - 1, 1)) = lower(substr(raw, i - 1, 1))
                THEN upper(substr(raw, i, 1)) ELSE lower(substr(raw, i, 1)) END), '') AS entity
  FROM (SELECT * FROM pattern_names UNION ALL SELECT * FROM product_names)
),
distinct_names AS (SELECT DISTINCT article_id, ts, entity, entity_type FROM names),
window_counts AS (
  SELECT date_trunc('minute', ts) - to_minutes(r.i) AS window_start, entity, count(*) AS count
  FROM distinct_names, range(2) AS r(i) WHERE ts IS NOT NULL GROUP BY ALL
),
totals AS (SELECT entity, CAST(sum(count) AS BIGINT) AS total FROM window_counts GROUP BY entity)
SELECT CAST(row_number() OVER (ORDER BY total DESC, entity) AS INTEGER) AS rank, entity, total
FROM totals ORDER BY total DESC, entity LIMIT 10"""
