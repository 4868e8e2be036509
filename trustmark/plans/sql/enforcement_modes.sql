-- Mode and override per request.
WITH req AS (
  SELECT request_id, CASE WHEN env IS NULL OR env = '' THEN 'unknown' ELSE env END AS env,
    coalesce(lower(trim(enforcement_mode)), '') AS param,
    CASE WHEN maturity_override IS NULL OR trim(maturity_override) = '' THEN 'none' ELSE lower(trim(maturity_override)) END AS override
  FROM deploy_requests
), cand AS (
  SELECT q.request_id, c.value_string, c.updated_at, c.env = '*' AS fb
  FROM req q JOIN gate_config c ON c.config_key = 'enforcement_mode' AND (c.env = q.env OR c.env = '*')
), cfg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fb, updated_at DESC, value_string DESC NULLS LAST) rn FROM cand) WHERE rn = 1
), m AS (
  SELECT q.request_id, q.env, q.override,
    CASE WHEN q.param <> '' THEN q.param
         ELSE lower(trim(CASE WHEN cfg.value_string IS NULL OR cfg.value_string = '' THEN 'warn' ELSE cfg.value_string END)) END AS m0
  FROM req q LEFT JOIN cfg USING (request_id)
)
SELECT request_id, env, override,
  CASE WHEN override = 'warn_only' THEN 'warn' WHEN m0 IN ('off', 'warn', 'block') THEN m0 ELSE 'warn' END AS mode
FROM m
