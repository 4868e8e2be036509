-- The twenty newest snapshots per env.
SELECT env, position, collected_at, run_id, readiness_passed, blocked_reasons FROM (
  SELECT *, (row_number() OVER (PARTITION BY env ORDER BY collected_at DESC, run_id DESC, commit_sha DESC NULLS LAST))::INT AS position
  FROM readiness_log) WHERE position <= 20
