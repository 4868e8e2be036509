-- Unknown placeholders for request envs x checks lacking an exact-env report.
WITH envs AS (SELECT DISTINCT env FROM deploy_requests WHERE env IS NOT NULL AND trim(env) <> '')
SELECT e.env, c.check_id, 'Unknown' AS status, 'Status not yet provided' AS notes,
  TIMESTAMPTZ '2026-12-31 00:00:00+00' AS updated_at, 'evidence_stub' AS updated_by
FROM envs e CROSS JOIN check_catalog c
WHERE NOT EXISTS (SELECT 1 FROM status_log s WHERE s.env = e.env AND s.check_id = c.check_id)
