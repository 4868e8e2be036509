-- Newest version of every evidence record that has an id, with its earliest ingestion and number of rows.
WITH raw AS (
  SELECT 'monitors' AS feed, 'monitor_id' AS field, * FROM monitor_feed
  UNION ALL SELECT 'alerts', 'id', * FROM alert_feed
  UNION ALL SELECT 'assets', 'id', * FROM asset_feed
), named AS (
  SELECT feed, ingested_at, payload, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON ->> field END AS record_id
  FROM raw WHERE payload IS NOT NULL
)
SELECT feed, record_id, ingested_at, payload, min(ingested_at) OVER w AS first_ingested_at, count(*) OVER w AS copies
FROM named WHERE record_id IS NOT NULL
WINDOW w AS (PARTITION BY feed, record_id)
QUALIFY row_number() OVER (PARTITION BY feed, record_id ORDER BY ingested_at DESC, payload DESC) = 1
