-- Evidence names absent from every registry row, per feed.
WITH ev AS (
  SELECT 'monitors' AS feed, ingested_at, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM monitor_feed WHERE payload IS NOT NULL
  UNION ALL SELECT 'alerts', ingested_at, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END FROM alert_feed WHERE payload IS NOT NULL
  UNION ALL SELECT 'assets', ingested_at, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END FROM asset_feed WHERE payload IS NOT NULL
), named AS (
  SELECT feed, ingested_at, lower(trim(CASE WHEN feed = 'assets'
      THEN coalesce(j->>'name', j->>'title', j->>'dataset_name', j->>'table_name')
      ELSE coalesce(j->>'dataset_name', j->>'dataset', j->>'table_name', j->>'table') END, ' ')) AS dataset_name
  FROM ev
), listed AS (
  SELECT DISTINCT lower(trim(j->>'dataset_name', ' ')) AS dataset_name
  FROM (SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM dataset_registry)
  WHERE j->>'dataset_name' IS NOT NULL
)
SELECT feed, dataset_name, count(*)::BIGINT AS evidence_rows, max(ingested_at) AS last_ingested_at
FROM named WHERE dataset_name IS NOT NULL AND dataset_name NOT IN (SELECT dataset_name FROM listed)
GROUP BY 1, 2
