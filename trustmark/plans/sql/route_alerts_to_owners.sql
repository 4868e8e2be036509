-- Each alert once, with owner and steward of the newest asset row of its dataset at that time.
WITH f AS (
  SELECT ingested_at, payload, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM asset_feed WHERE payload IS NOT NULL
), s AS (
  SELECT ingested_at, payload,
    lower(trim(coalesce(j->>'name', j->>'title', j->>'dataset_name', j->>'table_name'), ' ')) AS dataset_name,
    CASE WHEN lower(trim(coalesce(j->>'endorsed', j->>'endorsed_flag', 'false'))) IN ('true','t','yes','y','1') THEN true
         WHEN lower(trim(coalesce(j->>'endorsed', j->>'endorsed_flag', 'false'))) IN ('false','f','no','n','0') THEN false END AS endorsed,
    coalesce(j->>'owner', j->>'owner_name') AS owner,
    coalesce(j->>'steward', j->>'steward_name') AS steward,
    CASE WHEN lower(trim(coalesce(j->>'lineage_present', j->>'has_lineage', 'false'))) IN ('true','t','yes','y','1') THEN true
         WHEN lower(trim(coalesce(j->>'lineage_present', j->>'has_lineage', 'false'))) IN ('false','f','no','n','0') THEN false END AS lineage_present
  FROM f
), a AS (
  SELECT ingested_at, payload, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM alert_feed WHERE payload IS NOT NULL
), first AS (
  SELECT j->>'id' AS alert_id, ingested_at,
    lower(trim(coalesce(j->>'dataset_name', j->>'dataset', j->>'table_name', j->>'table'), ' ')) AS dataset_name,
    coalesce(j->>'severity', j->>'priority') AS severity
  FROM a WHERE j->>'id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY j->>'id' ORDER BY ingested_at, payload DESC) = 1
), t AS (
  SELECT * FROM s WHERE dataset_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dataset_name, ingested_at ORDER BY payload DESC) = 1
)
SELECT alert_id, first.ingested_at, first.dataset_name, severity, owner, steward
FROM first ASOF LEFT JOIN t ON first.dataset_name = t.dataset_name AND first.ingested_at >= t.ingested_at
