-- Per env and day of the span: statuses visible before the next midnight, scoped first; total and verdict.
WITH envs AS (SELECT DISTINCT env FROM status_log WHERE env IS NOT NULL AND env <> ''),
days AS (SELECT unnest(generate_series(DATE '2026-10-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS d),
cand AS (
  SELECT e.env, dd.d, s.check_id, s.status, s.updated_at, s.notes, s.env IS NULL AS g
  FROM envs e CROSS JOIN days dd JOIN status_log s
    ON (s.env = e.env OR s.env IS NULL) AND s.updated_at < (dd.d + 1)::TIMESTAMP AT TIME ZONE 'UTC'
), r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY env, d, check_id ORDER BY g, updated_at DESC, status DESC, notes DESC NULLS LAST) rn FROM cand) WHERE rn = 1
), t AS (
  SELECT e.env, dd.d, c.dimension, c.weight, coalesce(r.status, 'Unknown') AS st
  FROM envs e CROSS JOIN days dd CROSS JOIN check_catalog c
  LEFT JOIN r ON r.env = e.env AND r.d = dd.d AND r.check_id = c.check_id
)
SELECT env, d AS report_date,
  coalesce(sum(weight * CASE st WHEN 'Pass' THEN 1.0 WHEN 'Partial' THEN 0.5 ELSE 0.0 END), 0.0) AS total_score,
  CASE WHEN bool_or(dimension = 'Security' AND st = 'Fail') THEN 'Not Ready' ELSE 'Ready' END AS overall_status,
  (count(*) FILTER (WHERE st = 'Unknown'))::INT AS unknown_checks
FROM t GROUP BY 1, 2
