-- Scored checks summed per env and dimension.
WITH envs AS (SELECT DISTINCT env FROM status_log WHERE env IS NOT NULL AND env <> ''),
cand AS (
  SELECT e.env, s.check_id, s.status, s.notes, s.updated_at, s.env IS NULL AS g
  FROM envs e JOIN status_log s ON s.env = e.env OR s.env IS NULL
), r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY env, check_id ORDER BY g, updated_at DESC, status DESC, notes DESC NULLS LAST) rn FROM cand) WHERE rn = 1
), t AS (
  SELECT e.env, c.dimension, c.weight, coalesce(r.status, 'Unknown') AS st
  FROM envs e CROSS JOIN check_catalog c LEFT JOIN r ON r.env = e.env AND r.check_id = c.check_id
)
SELECT env, dimension,
  sum(weight * CASE st WHEN 'Pass' THEN 1.0 WHEN 'Partial' THEN 0.5 ELSE 0.0 END) AS dimension_score,
  sum(weight)::BIGINT AS dimension_weight,
  (count(*) FILTER (WHERE st = 'Pass'))::BIGINT AS pass_count,
  (count(*) FILTER (WHERE st = 'Partial'))::BIGINT AS partial_count,
  (count(*) FILTER (WHERE st = 'Fail'))::BIGINT AS fail_count,
  (count(*) FILTER (WHERE st = 'Unknown'))::BIGINT AS unknown_count
FROM t GROUP BY 1, 2
