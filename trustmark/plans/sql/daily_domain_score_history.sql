-- The domain scorecard at the end of each day 2026-10-01..2026-12-31 (evidence ingested before next midnight).
WITH days AS (SELECT unnest(generate_series(DATE '2026-10-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS d),
inv AS (
  SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM dataset_registry
), ds AS (
  SELECT DISTINCT j->>'dataset_id' AS dataset_id, lower(trim(j->>'dataset_name', ' ')) AS dataset_name, j->>'domain_name' AS domain_name
  FROM inv WHERE coalesce(NOT (lower(trim(j->>'is_active')) IN ('false','f','no','n','0')), true)
), ev AS (
  SELECT 'm' AS k, ingested_at, payload, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM monitor_feed WHERE payload IS NOT NULL
  UNION ALL
  SELECT 'a', ingested_at, payload, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END FROM alert_feed WHERE payload IS NOT NULL
), evn AS (
  SELECT k, ingested_at, lower(trim(coalesce(j->>'dataset_name', j->>'dataset', j->>'table_name', j->>'table'), ' ')) AS n FROM ev
), mon AS (
  SELECT dd.d, e.n, count(*) AS c FROM days dd JOIN evn e ON e.k = 'm' AND e.ingested_at < (dd.d + 1)::TIMESTAMP AT TIME ZONE 'UTC' GROUP BY 1, 2
), alr AS (
  SELECT dd.d, e.n, count(*) AS c FROM days dd JOIN evn e ON e.k = 'a'
    AND e.ingested_at < (dd.d + 1)::TIMESTAMP AT TIME ZONE 'UTC' AND e.ingested_at >= (dd.d - 6)::TIMESTAMP AT TIME ZONE 'UTC' GROUP BY 1, 2
), ast AS (
  SELECT ingested_at, payload, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM asset_feed WHERE payload IS NOT NULL
), ast2 AS (
  SELECT ingested_at, payload, lower(trim(coalesce(j->>'name', j->>'title', j->>'dataset_name', j->>'table_name'), ' ')) AS n,
    lower(trim(coalesce(j->>'endorsed', j->>'endorsed_flag', 'false'))) IN ('true','t','yes','y','1') AS endorsed,
    coalesce(j->>'owner', j->>'owner_name') AS owner, coalesce(j->>'steward', j->>'steward_name') AS steward,
    lower(trim(coalesce(j->>'lineage_present', j->>'has_lineage', 'false'))) IN ('true','t','yes','y','1') AS lineage_present
  FROM ast
), asd AS (
  SELECT * FROM (
    SELECT dd.d, a.*, row_number() OVER (PARTITION BY dd.d, a.n ORDER BY a.ingested_at DESC, a.payload DESC) AS rn
    FROM days dd JOIN ast2 a ON a.n IS NOT NULL AND a.ingested_at < (dd.d + 1)::TIMESTAMP AT TIME ZONE 'UTC') WHERE rn = 1
), sc AS (
  SELECT dd.d, x.dataset_id, x.dataset_name, x.domain_name,
    ((CASE WHEN coalesce(m.c, 0) > 0 THEN 100 ELSE 0 END)
     + (CASE WHEN coalesce(l.c, 0) = 0 THEN 100 WHEN l.c <= 3 THEN 85 ELSE 60 END)
     + (CASE WHEN coalesce(s.endorsed, false) THEN 100 ELSE 40 END)
     + (CASE WHEN s.owner IS NOT NULL AND s.steward IS NOT NULL THEN 100 WHEN s.owner IS NOT NULL OR s.steward IS NOT NULL THEN 70 ELSE 30 END)
     + (CASE WHEN coalesce(s.lineage_present, false) THEN 100 ELSE 50 END)) / 5.0 AS score
  FROM days dd CROSS JOIN ds x
  LEFT JOIN mon m ON m.d = dd.d AND m.n = x.dataset_name
  LEFT JOIN alr l ON l.d = dd.d AND l.n = x.dataset_name
  LEFT JOIN asd s ON s.d = dd.d AND s.n = x.dataset_name
), g AS (SELECT d, domain_name, avg(score) AS domain_score, count(*)::BIGINT AS dataset_count FROM sc GROUP BY 1, 2)
SELECT d AS report_date, domain_name, domain_score,
  CASE WHEN domain_score >= 90 THEN 'Green' WHEN domain_score >= 75 THEN 'Yellow' ELSE 'Red' END AS domain_status, dataset_count
FROM g
