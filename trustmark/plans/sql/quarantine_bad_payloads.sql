-- Raw rows the scorecard cannot use, with the first defect.
WITH raw AS (
  SELECT 'monitors' AS feed, ingested_at, payload FROM monitor_feed
  UNION ALL SELECT 'alerts', ingested_at, payload FROM alert_feed
  UNION ALL SELECT 'assets', ingested_at, payload FROM asset_feed
), c AS (
  SELECT feed, ingested_at, payload,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN NOT json_valid(payload) THEN 'invalid_json'
         WHEN json_type(payload::JSON) <> 'OBJECT' THEN 'not_object'
         WHEN feed = 'assets' AND coalesce(payload::JSON->>'name', payload::JSON->>'title', payload::JSON->>'dataset_name', payload::JSON->>'table_name') IS NULL THEN 'no_name'
         WHEN feed <> 'assets' AND coalesce(payload::JSON->>'dataset_name', payload::JSON->>'dataset', payload::JSON->>'table_name', payload::JSON->>'table') IS NULL THEN 'no_name'
    END AS reason
  FROM raw
)
SELECT feed, ingested_at, reason, payload FROM c WHERE reason IS NOT NULL
