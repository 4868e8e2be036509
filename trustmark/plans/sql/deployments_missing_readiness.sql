-- Requests not skipped whose env has no snapshot.
WITH req AS (
  SELECT request_id, requested_at, CASE WHEN env IS NULL OR env = '' THEN 'unknown' ELSE env END AS env,
    CASE WHEN maturity_override IS NULL OR trim(maturity_override) = '' THEN 'none' ELSE lower(trim(maturity_override)) END AS ovr
  FROM deploy_requests
)
SELECT request_id, requested_at, env FROM req
WHERE ovr <> 'skip' AND env NOT IN (SELECT DISTINCT env FROM readiness_log WHERE env IS NOT NULL)
