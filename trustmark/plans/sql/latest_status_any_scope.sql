-- Newest report per env and check, scoped or global; ties: scoped, larger status, notes, writer.
WITH envs AS (SELECT DISTINCT env FROM status_log WHERE env IS NOT NULL AND env <> ''),
cand AS (
  SELECT e.env, s.check_id, s.status, s.notes, s.updated_at, s.updated_by, s.env IS NULL AS g
  FROM envs e JOIN status_log s ON s.env = e.env OR s.env IS NULL
)
SELECT env, check_id, status, notes, updated_at, updated_by FROM (
  SELECT *, row_number() OVER (PARTITION BY env, check_id
    ORDER BY updated_at DESC, g ASC, status DESC, notes DESC NULLS LAST, updated_by DESC NULLS LAST) rn FROM cand) WHERE rn = 1
