-- Placeholder snapshot and deployment record per request.
SELECT request_id, requested_at AS collected_at,
  CASE WHEN env IS NULL OR env = '' THEN 'unknown' ELSE env END AS env,
  CASE WHEN run_id IS NULL OR run_id = '' THEN 'unknown' ELSE run_id END AS run_id,
  CASE WHEN commit_sha = '' THEN NULL ELSE commit_sha END AS commit_sha,
  true AS readiness_passed, []::VARCHAR[] AS blocked_reasons, []::VARCHAR[] AS warned_reasons, '{}' AS gate_summary_json,
  CASE WHEN repo = '' THEN NULL ELSE repo END AS repo,
  CASE WHEN bundle_name IS NULL OR bundle_name = '' THEN 'unknown' ELSE bundle_name END AS bundle_name,
  CASE WHEN git_ref = '' THEN NULL ELSE git_ref END AS git_ref,
  CASE WHEN workflow_run_id = '' THEN NULL ELSE workflow_run_id END AS workflow_run_id
FROM deploy_requests
