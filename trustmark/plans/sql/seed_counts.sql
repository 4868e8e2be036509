-- Seed counts: first truthy of dataset_name, dataset (as text), all white space stripped, lower-cased.
WITH r AS (
  SELECT 'm' AS k, payload::JSON AS j FROM monitor_feed WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
  UNION ALL
  SELECT 'a', payload::JSON FROM alert_feed WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
), t AS (
  SELECT k,
    CASE WHEN json_type(j->'dataset_name') = 'VARCHAR' AND j->>'dataset_name' <> '' THEN j->'dataset_name'
         WHEN json_type(j->'dataset_name') IN ('BOOLEAN') AND j->>'dataset_name' = 'true' THEN j->'dataset_name'
         WHEN json_type(j->'dataset_name') IN ('BIGINT','UBIGINT','DOUBLE') AND (j->>'dataset_name')::DOUBLE <> 0 THEN j->'dataset_name'
         WHEN json_type(j->'dataset_name') = 'ARRAY' AND json_array_length(j->'dataset_name') > 0 THEN j->'dataset_name'
         WHEN json_type(j->'dataset_name') = 'OBJECT' AND (j->>'dataset_name') <> '{}' THEN j->'dataset_name'
         WHEN json_type(j->'dataset') = 'VARCHAR' AND j->>'dataset' <> '' THEN j->'dataset'
         WHEN json_type(j->'dataset') = 'BOOLEAN' AND j->>'dataset' = 'true' THEN j->'dataset'
         WHEN json_type(j->'dataset') IN ('BIGINT','UBIGINT','DOUBLE') AND (j->>'dataset')::DOUBLE <> 0 THEN j->'dataset'
         WHEN json_type(j->'dataset') = 'ARRAY' AND json_array_length(j->'dataset') > 0 THEN j->'dataset'
         WHEN json_type(j->'dataset') = 'OBJECT' AND (j->>'dataset') <> '{}' THEN j->'dataset' END AS v
  FROM r
), n AS (
  SELECT k, lower(regexp_replace(v->>'$', '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')) AS dataset_name
  FROM t
)
SELECT dataset_name, (count(*) FILTER (WHERE k = 'm'))::BIGINT AS monitor_count, (count(*) FILTER (WHERE k = 'a'))::BIGINT AS alert_count
FROM n WHERE dataset_name IS NOT NULL AND dataset_name <> '' GROUP BY 1
