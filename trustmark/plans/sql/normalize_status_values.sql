-- Canonical status per status-log row (white space stripped at both ends, lower-cased).
SELECT check_id, env, updated_at, status,
  CASE lower(regexp_replace(coalesce(status, ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'))
    WHEN 'pass' THEN 'Pass' WHEN 'passed' THEN 'Pass' WHEN 'partial' THEN 'Partial' WHEN 'partially' THEN 'Partial'
    WHEN 'fail' THEN 'Fail' WHEN 'failed' THEN 'Fail' ELSE 'Unknown' END AS status_norm
FROM status_log
