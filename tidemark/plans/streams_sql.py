"""Equivalent SQL (DuckDB dialect) for what the windowed count stream emits."""

from tidemark.plans.entities_sql import MENTIONS_CTE

# Mentions tagged with their micro-batch (UTC hour of append) and each of their windows marked.
MARKED_CTE = f"""{MENTIONS_CTE},
batched AS (SELECT *, date_trunc('hour', log_ts) AS batch FROM mentions),
per_batch AS (SELECT batch, max(fetched_at_ts) AS latest FROM batched GROUP BY batch),
marks AS (
  SELECT batch,
         max(latest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS w_before
  FROM per_batch
),
marked AS (
  SELECT b.entity, b.entity_type,
         date_trunc('minute', b.fetched_at_ts) - to_minutes(r.i) AS window_start,
         date_trunc('minute', b.fetched_at_ts) - to_minutes(r.i) + INTERVAL 2 MINUTE AS window_end,
         m.w_before IS NULL OR date_trunc('minute', b.fetched_at_ts) - to_minutes(r.i) + INTERVAL 2 MINUTE > m.w_before AS counted
  FROM batched b JOIN marks m ON b.batch = m.batch, range(2) AS r(i)
)"""

WATERMARK_SQL = f"""WITH {MENTIONS_CTE.strip()}
SELECT max(fetched_at_ts) - INTERVAL 2 MINUTE AS watermark FROM mentions"""

APPEND_FINAL_COUNTS_SQL = f"""WITH {MARKED_CTE.strip()}
SELECT window_start, window_end, entity, entity_type, count(*) AS count
FROM marked
WHERE counted AND window_end <= (SELECT max(fetched_at_ts) - INTERVAL 2 MINUTE FROM mentions)
GROUP BY ALL"""

# Without the time of emission, which differs from run to run.
ENTITY_COUNT_STREAM_SQL = f"""WITH {MENTIONS_CTE.strip()},
marked AS (
  SELECT entity, entity_type, date_trunc('minute', fetched_at_ts) - to_minutes(r.i) AS starts
  FROM mentions, range(2) AS r(i)
)
SELECT strftime(starts, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(starts + INTERVAL 2 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end,
       entity, entity_type, count(*)::INTEGER AS count
FROM marked
WHERE starts + INTERVAL 2 MINUTE <= (SELECT max(fetched_at_ts) - INTERVAL 2 MINUTE FROM mentions)
GROUP BY ALL"""

CHECKPOINT_RESUME_SQL = APPEND_FINAL_COUNTS_SQL

LATE_DATA_SQL = f"""WITH {MARKED_CTE.strip()}
SELECT window_start, window_end, entity, entity_type, count(*) AS late_mentions
FROM marked WHERE NOT counted GROUP BY ALL"""

RUNNING_COUNTS_SQL = f"""WITH {MENTIONS_CTE.strip()}
SELECT entity, entity_type, count(*) AS count FROM mentions GROUP BY ALL"""
