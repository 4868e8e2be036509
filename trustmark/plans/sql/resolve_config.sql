-- enforcement_mode per request env: exact env row before '*', newest, larger value; 'warn' when none or blank.
WITH envs AS (SELECT DISTINCT env FROM deploy_requests WHERE env IS NOT NULL AND env <> ''),
cand AS (
  SELECT e.env, c.value_string, c.updated_at, c.env = '*' AS fb
  FROM envs e JOIN gate_config c ON c.config_key = 'enforcement_mode' AND (c.env = e.env OR c.env = '*')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY env ORDER BY fb ASC, updated_at DESC, value_string DESC NULLS LAST) AS rn FROM cand
)
SELECT e.env, CASE WHEN r.value_string IS NULL OR r.value_string = '' THEN 'warn' ELSE r.value_string END AS value,
  r.fb AS from_fallback
FROM envs e LEFT JOIN r ON r.env = e.env AND r.rn = 1
