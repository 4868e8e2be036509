-- The gate replayed per request with config and snapshots visible at requested_at.
WITH req AS (
  SELECT request_id, requested_at, CASE WHEN env IS NULL OR env = '' THEN 'unknown' ELSE env END AS env,
    coalesce(lower(trim(enforcement_mode)), '') AS param,
    CASE WHEN maturity_override IS NULL OR trim(maturity_override) = '' THEN 'none' ELSE lower(trim(maturity_override)) END AS ovr
  FROM deploy_requests
), cand AS (
  SELECT q.request_id, c.value_string, c.updated_at, c.env = '*' AS fb
  FROM req q JOIN gate_config c ON c.config_key = 'enforcement_mode' AND (c.env = q.env OR c.env = '*') AND c.updated_at <= q.requested_at
), cfg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fb, updated_at DESC, value_string DESC NULLS LAST) rn FROM cand) WHERE rn = 1
), snap AS (
  SELECT * FROM (
    SELECT q.request_id, r.blocked_reasons, row_number() OVER (PARTITION BY q.request_id ORDER BY r.collected_at DESC, r.run_id DESC) rn
    FROM req q JOIN readiness_log r ON r.env = q.env AND r.collected_at <= q.requested_at) WHERE rn = 1
), m AS (
  SELECT q.request_id, q.requested_at, q.env, q.ovr,
    CASE WHEN q.param <> '' THEN q.param
         ELSE lower(trim(CASE WHEN cfg.value_string IS NULL OR cfg.value_string = '' THEN 'warn' ELSE cfg.value_string END)) END AS m0,
    s.request_id IS NOT NULL AS has_snap, coalesce(len(s.blocked_reasons), 0) AS nb
  FROM req q LEFT JOIN cfg USING (request_id) LEFT JOIN snap s USING (request_id)
), m2 AS (
  SELECT *, CASE WHEN ovr = 'warn_only' THEN 'warn' WHEN m0 IN ('off', 'warn', 'block') THEN m0 ELSE 'warn' END AS mode FROM m
)
SELECT request_id, requested_at, env, mode,
  CASE WHEN ovr = 'skip' THEN 'skipped' WHEN NOT has_snap THEN 'error' WHEN mode = 'block' AND nb > 0 THEN 'fail' ELSE 'pass' END AS decision
FROM m2
