-- Dataset 360 at as_of 2026-12-31T00:00:00Z, five metrics, weighted mean per dataset.
WITH inv AS (
  SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM dataset_registry
), inv2 AS (
  SELECT j->>'dataset_id' AS dataset_id, lower(trim(j->>'dataset_name', ' ')) AS dataset_name, j->>'domain_name' AS domain_name,
    CASE WHEN lower(trim(j->>'is_active')) IN ('true','t','yes','y','1') THEN true
         WHEN lower(trim(j->>'is_active')) IN ('false','f','no','n','0') THEN false END AS is_active
  FROM inv
), active AS (SELECT * FROM inv2 WHERE coalesce(is_active, true)),
mon AS (
  SELECT lower(trim(coalesce(j->>'dataset_name', j->>'dataset', j->>'table_name', j->>'table'), ' ')) AS dataset_name, count(*) AS n
  FROM (SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM monitor_feed WHERE payload IS NOT NULL)
  GROUP BY 1
), alr AS (
  SELECT lower(trim(coalesce(j->>'dataset_name', j->>'dataset', j->>'table_name', j->>'table'), ' ')) AS dataset_name, count(*) AS n
  FROM (SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM alert_feed
        WHERE payload IS NOT NULL AND ingested_at >= TIMESTAMPTZ '2026-12-24 00:00:00+00')
  GROUP BY 1
), ast AS (
  SELECT ingested_at, payload, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM asset_feed WHERE payload IS NOT NULL
), ast2 AS (
  SELECT lower(trim(coalesce(j->>'name', j->>'title', j->>'dataset_name', j->>'table_name'), ' ')) AS dataset_name,
    lower(trim(coalesce(j->>'endorsed', j->>'endorsed_flag', 'false'))) IN ('true','t','yes','y','1') AS endorsed,
    coalesce(j->>'owner', j->>'owner_name') AS owner, coalesce(j->>'steward', j->>'steward_name') AS steward,
    lower(trim(coalesce(j->>'lineage_present', j->>'has_lineage', 'false'))) IN ('true','t','yes','y','1') AS lineage_present,
    row_number() OVER (PARTITION BY lower(trim(coalesce(j->>'name', j->>'title', j->>'dataset_name', j->>'table_name'), ' '))
                       ORDER BY ingested_at DESC, payload DESC) AS rn
  FROM ast
), d AS (
  SELECT a.dataset_id, a.dataset_name, a.domain_name,
    CASE WHEN coalesce(m.n, 0) > 0 THEN 100 ELSE 0 END AS m1,
    CASE WHEN coalesce(l.n, 0) = 0 THEN 100 WHEN l.n <= 3 THEN 85 ELSE 60 END AS m2,
    CASE WHEN coalesce(s.endorsed, false) THEN 100 ELSE 40 END AS m3,
    CASE WHEN s.owner IS NOT NULL AND s.steward IS NOT NULL THEN 100 WHEN s.owner IS NOT NULL OR s.steward IS NOT NULL THEN 70 ELSE 30 END AS m4,
    CASE WHEN coalesce(s.lineage_present, false) THEN 100 ELSE 50 END AS m5
  FROM active a LEFT JOIN mon m USING (dataset_name) LEFT JOIN alr l USING (dataset_name)
  LEFT JOIN (SELECT * FROM ast2 WHERE rn = 1 AND dataset_name IS NOT NULL) s USING (dataset_name)
), g AS (
  SELECT DATE '2026-12-31' AS report_date, dataset_id, dataset_name, domain_name,
    sum((m1 + m2 + m3 + m4 + m5) * 20.0) / sum(100.0) AS dataset_score
  FROM d GROUP BY dataset_id, dataset_name, domain_name
)
SELECT report_date, dataset_id, dataset_name, domain_name, dataset_score,
  CASE WHEN dataset_score >= 90 THEN 'Green' WHEN dataset_score >= 75 THEN 'Yellow' ELSE 'Red' END AS dataset_status
FROM g
