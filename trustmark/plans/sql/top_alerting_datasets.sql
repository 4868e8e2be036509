-- Twenty names with most alert rows since 2026-12-24T00:00:00Z, count desc then name.
WITH s AS (
  SELECT lower(trim(coalesce(j->>'dataset_name', j->>'dataset', j->>'table_name', j->>'table'), ' ')) AS dataset_name
  FROM (SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM alert_feed
        WHERE payload IS NOT NULL AND ingested_at >= TIMESTAMPTZ '2026-12-24 00:00:00+00')
), c AS (SELECT dataset_name, count(*)::BIGINT AS alert_count_7d FROM s WHERE dataset_name IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY alert_count_7d DESC, dataset_name ASC))::INT AS rank, dataset_name, alert_count_7d
FROM c ORDER BY alert_count_7d DESC, dataset_name ASC LIMIT 20
