-- Alert rows per normalised name ingested at or after 2026-12-24T00:00:00Z (as_of minus seven days).
WITH f AS (
  SELECT ingested_at, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM alert_feed WHERE payload IS NOT NULL
), s AS (
  SELECT ingested_at, lower(trim(coalesce(j->>'dataset_name', j->>'dataset', j->>'table_name', j->>'table'), ' ')) AS dataset_name FROM f
)
SELECT dataset_name, count(*)::BIGINT AS alert_count_7d FROM s
WHERE dataset_name IS NOT NULL AND ingested_at >= TIMESTAMPTZ '2026-12-24 00:00:00+00'
GROUP BY 1
