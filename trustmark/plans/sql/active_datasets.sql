-- Inventory rows whose is_active is not false.
WITH inv AS (
  SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM dataset_registry
), s AS (
  SELECT j->>'dataset_id' AS dataset_id, lower(trim(j->>'dataset_name', ' ')) AS dataset_name, j->>'domain_name' AS domain_name,
    CASE WHEN lower(trim(j->>'is_active')) IN ('true','t','yes','y','1') THEN true
         WHEN lower(trim(j->>'is_active')) IN ('false','f','no','n','0') THEN false END AS is_active
  FROM inv
)
SELECT * FROM s WHERE coalesce(is_active, true)
