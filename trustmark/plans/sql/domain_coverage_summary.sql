-- Counts per domain over the dataset 360 at as_of 2026-12-31T00:00:00Z.
WITH inv AS (
  SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM dataset_registry
), active AS (
  SELECT lower(trim(j->>'dataset_name', ' ')) AS dataset_name, j->>'domain_name' AS domain_name
  FROM inv WHERE coalesce(NOT (lower(trim(j->>'is_active')) IN ('false','f','no','n','0')), true)
), mon AS (
  SELECT lower(trim(coalesce(j->>'dataset_name', j->>'dataset', j->>'table_name', j->>'table'), ' ')) AS dataset_name, count(*) AS n
  FROM (SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM monitor_feed WHERE payload IS NOT NULL)
  GROUP BY 1
), alr AS (
  SELECT lower(trim(coalesce(j->>'dataset_name', j->>'dataset', j->>'table_name', j->>'table'), ' ')) AS dataset_name, count(*) AS n
  FROM (SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM alert_feed
        WHERE payload IS NOT NULL AND ingested_at >= TIMESTAMPTZ '2026-12-24 00:00:00+00')
  GROUP BY 1
), ast AS (
  SELECT * FROM (
    SELECT lower(trim(coalesce(j->>'name', j->>'title', j->>'dataset_name', j->>'table_name'), ' ')) AS dataset_name,
      lower(trim(coalesce(j->>'endorsed', j->>'endorsed_flag', 'false'))) IN ('true','t','yes','y','1') AS endorsed,
      coalesce(j->>'owner', j->>'owner_name') AS owner, coalesce(j->>'steward', j->>'steward_name') AS steward,
      lower(trim(coalesce(j->>'lineage_present', j->>'has_lineage', 'false'))) IN ('true','t','yes','y','1') AS lineage_present,
      row_number() OVER (PARTITION BY lower(trim(coalesce(j->>'name', j->>'title', j->>'dataset_name', j->>'table_name'), ' '))
                         ORDER BY ingested_at DESC, payload DESC) AS rn
    FROM (SELECT ingested_at, payload, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
          FROM asset_feed WHERE payload IS NOT NULL))
  WHERE rn = 1 AND dataset_name IS NOT NULL
)
SELECT a.domain_name, count(*)::BIGINT AS datasets,
  (count(*) FILTER (WHERE coalesce(m.n, 0) > 0))::BIGINT AS monitored,
  (count(*) FILTER (WHERE coalesce(l.n, 0) > 0))::BIGINT AS alerting,
  (count(*) FILTER (WHERE coalesce(s.endorsed, false)))::BIGINT AS endorsed,
  (count(*) FILTER (WHERE s.owner IS NOT NULL AND s.steward IS NOT NULL))::BIGINT AS fully_owned,
  (count(*) FILTER (WHERE coalesce(s.lineage_present, false)))::BIGINT AS with_lineage
FROM active a LEFT JOIN mon m USING (dataset_name) LEFT JOIN alr l USING (dataset_name) LEFT JOIN ast s USING (dataset_name)
GROUP BY 1
