-- Periods in which the facts of the newest asset row per name stay the same.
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
), t AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_name, ingested_at ORDER BY payload DESC) AS rn FROM s WHERE dataset_name IS NOT NULL
), c AS (
  SELECT *, row(endorsed, owner, steward, lineage_present)::VARCHAR || coalesce(length(owner), -1) || ',' || coalesce(length(steward), -1) AS facts
  FROM t WHERE rn = 1
), p AS (
  SELECT *, lag(facts) OVER (PARTITION BY dataset_name ORDER BY ingested_at) AS before FROM c
)
SELECT dataset_name, ingested_at AS valid_from, lead(ingested_at) OVER (PARTITION BY dataset_name ORDER BY ingested_at) AS valid_to,
  endorsed, owner, steward, lineage_present
FROM p WHERE before IS NULL OR before <> facts
