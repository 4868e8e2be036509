-- Rows, distinct records and exact repeats per feed and name.
WITH ev AS (
  SELECT 'monitors' AS feed, ingested_at, payload, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j, 'monitor_id' AS idf FROM monitor_feed WHERE payload IS NOT NULL
  UNION ALL SELECT 'alerts', ingested_at, payload, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END, 'id' FROM alert_feed WHERE payload IS NOT NULL
), s AS (
  SELECT feed, ingested_at, payload,
    lower(trim(coalesce(j->>'dataset_name', j->>'dataset', j->>'table_name', j->>'table'), ' ')) AS dataset_name,
    CASE WHEN feed = 'monitors' THEN j->>'monitor_id' ELSE j->>'id' END AS rid
  FROM ev
), k AS (SELECT * FROM s WHERE dataset_name IS NOT NULL AND rid IS NOT NULL),
x AS (SELECT feed, dataset_name, count(*) - 1 AS extra FROM k GROUP BY feed, dataset_name, ingested_at, payload)
SELECT a.feed, a.dataset_name, a.n AS rows, a.records, a.n - a.records AS repeated_rows, b.dups AS exact_duplicates
FROM (SELECT feed, dataset_name, count(*)::BIGINT AS n, count(DISTINCT rid)::BIGINT AS records FROM k GROUP BY 1, 2) a
JOIN (SELECT feed, dataset_name, sum(extra)::BIGINT AS dups FROM x GROUP BY 1, 2) b USING (feed, dataset_name)
