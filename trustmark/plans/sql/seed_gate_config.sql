-- Config after inserting the missing '*' enforcement_mode default.
SELECT env, config_key, value_type, value_string, description, updated_at FROM gate_config
UNION ALL
SELECT '*', 'enforcement_mode', 'string', 'warn', 'Default enforcement mode (*): warn', TIMESTAMPTZ '2026-12-31 00:00:00+00'
WHERE NOT EXISTS (SELECT 1 FROM gate_config WHERE env = '*' AND config_key = 'enforcement_mode')
