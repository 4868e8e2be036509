-- Active datasets with no monitor row for their name, with recent alert counts.
WITH inv AS (
  SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM dataset_registry
), active AS (
  SELECT DISTINCT j->>'dataset_id' AS dataset_id, lower(trim(j->>'dataset_name', ' ')) AS dataset_name, j->>'domain_name' AS domain_name,
    j->>'business_owner' AS business_owner, j->>'technical_owner' AS technical_owner
  FROM inv WHERE coalesce(NOT (lower(trim(j->>'is_active')) IN ('false','f','no','n','0')), true)
), mon AS (
  SELECT DISTINCT lower(trim(coalesce(j->>'dataset_name', j->>'dataset', j->>'table_name', j->>'table'), ' ')) AS dataset_name
  FROM (SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM monitor_feed WHERE payload IS NOT NULL)
), alr AS (
  SELECT lower(trim(coalesce(j->>'dataset_name', j->>'dataset', j->>'table_name', j->>'table'), ' ')) AS dataset_name, count(*) AS n
  FROM (SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM alert_feed
        WHERE payload IS NOT NULL AND ingested_at >= TIMESTAMPTZ '2026-12-24 00:00:00+00')
  GROUP BY 1
)
SELECT a.dataset_id, a.dataset_name, a.domain_name, a.business_owner, a.technical_owner, coalesce(l.n, 0)::BIGINT AS alert_count_7d
FROM active a LEFT JOIN alr l ON l.dataset_name = a.dataset_name
WHERE a.dataset_name IS NULL OR a.dataset_name NOT IN (SELECT dataset_name FROM mon WHERE dataset_name IS NOT NULL)
