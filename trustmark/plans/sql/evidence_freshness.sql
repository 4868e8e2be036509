-- Hours since each active dataset's newest monitor, alert and asset row at 2026-12-31T00:00:00Z.
WITH inv AS (
  SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM dataset_registry
), ds AS (
  SELECT DISTINCT j->>'dataset_id' AS dataset_id, lower(trim(j->>'dataset_name', ' ')) AS dataset_name, j->>'domain_name' AS domain_name
  FROM inv WHERE coalesce(NOT (lower(trim(j->>'is_active')) IN ('false','f','no','n','0')), true)
), ev AS (
  SELECT 'm' AS k, ingested_at, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM monitor_feed WHERE payload IS NOT NULL
  UNION ALL SELECT 'a', ingested_at, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END FROM alert_feed WHERE payload IS NOT NULL
  UNION ALL SELECT 's', ingested_at, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END FROM asset_feed WHERE payload IS NOT NULL
), n AS (
  SELECT k, ingested_at, lower(trim(CASE WHEN k = 's' THEN coalesce(j->>'name', j->>'title', j->>'dataset_name', j->>'table_name')
                                    ELSE coalesce(j->>'dataset_name', j->>'dataset', j->>'table_name', j->>'table') END, ' ')) AS dataset_name
  FROM ev WHERE ingested_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
), last_ AS (
  SELECT dataset_name, max(ingested_at) FILTER (WHERE k = 'm') AS lm, max(ingested_at) FILTER (WHERE k = 'a') AS la,
    max(ingested_at) FILTER (WHERE k = 's') AS ls
  FROM n WHERE dataset_name IS NOT NULL GROUP BY 1
)
SELECT d.dataset_id, d.dataset_name, d.domain_name,
  (epoch_us(TIMESTAMPTZ '2026-12-31 00:00:00+00') - epoch_us(l.lm)) / 3600000000.0 AS hours_since_monitor,
  (epoch_us(TIMESTAMPTZ '2026-12-31 00:00:00+00') - epoch_us(l.la)) / 3600000000.0 AS hours_since_alert,
  (epoch_us(TIMESTAMPTZ '2026-12-31 00:00:00+00') - epoch_us(l.ls)) / 3600000000.0 AS hours_since_asset
FROM ds d LEFT JOIN last_ l ON l.dataset_name = d.dataset_name
