-- Monitor rows per normalised dataset name over all history.
WITH f AS (
  SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM monitor_feed WHERE payload IS NOT NULL
), s AS (
  SELECT lower(trim(coalesce(j->>'dataset_name', j->>'dataset', j->>'table_name', j->>'table'), ' ')) AS dataset_name FROM f
)
SELECT dataset_name, count(*)::BIGINT AS monitor_count FROM s WHERE dataset_name IS NOT NULL GROUP BY 1
