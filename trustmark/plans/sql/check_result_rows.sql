-- Per request and catalog check: status known at request time, scored.
WITH req AS (
  SELECT request_id, requested_at, CASE WHEN env IS NULL OR env = '' THEN 'unknown' ELSE env END AS env,
    CASE WHEN run_id IS NULL OR run_id = '' THEN 'manual' ELSE run_id END AS run_id,
    CASE WHEN commit_sha = '' THEN NULL ELSE commit_sha END AS commit_sha
  FROM deploy_requests
), cand AS (
  SELECT q.request_id, s.check_id, s.status, s.notes, s.updated_at, s.env IS NULL AS g
  FROM req q JOIN status_log s ON (s.env = q.env OR s.env IS NULL) AND s.updated_at <= q.requested_at
), r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, check_id ORDER BY g, updated_at DESC, status DESC, notes DESC NULLS LAST) rn FROM cand) WHERE rn = 1
)
SELECT q.request_id, q.requested_at AS collected_at, q.env, q.run_id, q.commit_sha, c.check_id, c.dimension, c.check_name, c.weight,
  coalesce(r.status, 'Unknown') AS status_norm, r.notes,
  CASE coalesce(r.status, 'Unknown') WHEN 'Pass' THEN 1.0 WHEN 'Partial' THEN 0.5 ELSE 0.0 END AS score,
  c.weight * CASE coalesce(r.status, 'Unknown') WHEN 'Pass' THEN 1.0 WHEN 'Partial' THEN 0.5 ELSE 0.0 END AS weighted_score
FROM req q CROSS JOIN check_catalog c LEFT JOIN r ON r.request_id = q.request_id AND r.check_id = c.check_id
