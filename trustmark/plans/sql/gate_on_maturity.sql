-- Gate per request from its mode and the maturity verdict computed with statuses known at request time.
WITH req AS (
  SELECT request_id, requested_at, CASE WHEN env IS NULL OR env = '' THEN 'unknown' ELSE env END AS env,
    coalesce(lower(trim(enforcement_mode)), '') AS param,
    CASE WHEN maturity_override IS NULL OR trim(maturity_override) = '' THEN 'none' ELSE lower(trim(maturity_override)) END AS ovr
  FROM deploy_requests
), cand AS (
  SELECT q.request_id, c.value_string, c.updated_at, c.env = '*' AS fb
  FROM req q JOIN gate_config c ON c.config_key = 'enforcement_mode' AND (c.env = q.env OR c.env = '*')
), cfg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fb, updated_at DESC, value_string DESC NULLS LAST) rn FROM cand) WHERE rn = 1
), m AS (
  SELECT q.request_id, q.env, q.ovr,
    CASE WHEN q.param <> '' THEN q.param
         ELSE lower(trim(CASE WHEN cfg.value_string IS NULL OR cfg.value_string = '' THEN 'warn' ELSE cfg.value_string END)) END AS m0
  FROM req q LEFT JOIN cfg USING (request_id)
), modes AS (
  SELECT request_id, env, ovr, CASE WHEN ovr = 'warn_only' THEN 'warn' WHEN m0 IN ('off', 'warn', 'block') THEN m0 ELSE 'warn' END AS mode FROM m
), st AS (
  SELECT q.request_id, s.check_id, s.status, s.notes, s.updated_at, s.env IS NULL AS g
  FROM req q JOIN status_log s ON (s.env = q.env OR s.env IS NULL) AND s.updated_at <= q.requested_at
), r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, check_id ORDER BY g, updated_at DESC, status DESC, notes DESC NULLS LAST) rn FROM st) WHERE rn = 1
), v AS (
  SELECT q.request_id, bool_or(c.dimension = 'Security' AND coalesce(r.status, 'Unknown') = 'Fail') AS blocked
  FROM req q CROSS JOIN check_catalog c LEFT JOIN r ON r.request_id = q.request_id AND r.check_id = c.check_id
  GROUP BY 1
)
SELECT modes.request_id, modes.env, modes.mode,
  CASE WHEN v.blocked THEN ['Security check failed'] ELSE []::VARCHAR[] END AS blocked_reasons,
  CASE WHEN ovr = 'skip' THEN 'skipped' WHEN mode = 'block' AND v.blocked THEN 'fail' ELSE 'pass' END AS decision
FROM modes JOIN v USING (request_id)
