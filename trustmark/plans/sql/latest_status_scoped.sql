-- Per env (non-null, non-empty) and check seen in its own or global rows: scoped rows first, then newest,
-- larger status, larger notes.
WITH envs AS (SELECT DISTINCT env FROM status_log WHERE env IS NOT NULL AND env <> ''),
cand AS (
  SELECT e.env, s.check_id, s.status, s.notes, s.updated_at, s.env IS NULL AS from_global
  FROM envs e JOIN status_log s ON s.env = e.env OR s.env IS NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY env, check_id
    ORDER BY from_global ASC, updated_at DESC, status DESC, notes DESC NULLS LAST) AS rn FROM cand
)
SELECT env, check_id, status, notes, from_global, updated_at FROM r WHERE rn = 1
