-- Newest snapshot per env (ties: larger run id, then larger commit).
SELECT env, collected_at, run_id, commit_sha, readiness_passed, blocked_reasons, warned_reasons FROM (
  SELECT *, row_number() OVER (PARTITION BY env ORDER BY collected_at DESC, run_id DESC, commit_sha DESC NULLS LAST) rn
  FROM readiness_log) WHERE rn = 1
