-- Baseline batch: Partial for weight >= 10, else Pass, for every request env and check.
WITH envs AS (SELECT DISTINCT env FROM deploy_requests WHERE env IS NOT NULL AND trim(env) <> '')
SELECT e.env, c.check_id, CASE WHEN c.weight >= 10 THEN 'Partial' ELSE 'Pass' END AS status, 'baseline' AS notes,
  TIMESTAMPTZ '2026-12-31 00:00:00+00' AS updated_at, 'baseline_loader' AS updated_by
FROM envs e CROSS JOIN check_catalog c
