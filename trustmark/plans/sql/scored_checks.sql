-- Every env x catalog check with its resolved status (stored as is; none gives Unknown), scored.
WITH envs AS (SELECT DISTINCT env FROM status_log WHERE env IS NOT NULL AND env <> ''),
cand AS (
  SELECT e.env, s.check_id, s.status, s.notes, s.updated_at, s.env IS NULL AS from_global
  FROM envs e JOIN status_log s ON s.env = e.env OR s.env IS NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY env, check_id
    ORDER BY from_global ASC, updated_at DESC, status DESC, notes DESC NULLS LAST) AS rn FROM cand
), t AS (
  SELECT e.env, c.check_id, c.dimension, c.check_name, c.weight, coalesce(r.status, 'Unknown') AS status_norm, r.notes
  FROM envs e CROSS JOIN check_catalog c LEFT JOIN r ON r.env = e.env AND r.check_id = c.check_id AND r.rn = 1
)
SELECT *, CASE status_norm WHEN 'Pass' THEN 1.0 WHEN 'Partial' THEN 0.5 ELSE 0.0 END AS score,
  weight * CASE status_norm WHEN 'Pass' THEN 1.0 WHEN 'Partial' THEN 0.5 ELSE 0.0 END AS weighted_score
FROM t
