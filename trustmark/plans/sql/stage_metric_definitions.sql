-- The ten metric definition fields; weight read as a double when it is numeric text.
WITH f AS (
  SELECT ingested_at, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM metric_registry
)
SELECT ingested_at, j->>'metric_id' AS metric_id, j->>'metric_name' AS metric_name, j->>'section' AS section,
  TRY_CAST(j->>'weight' AS DOUBLE) AS weight, j->>'formula' AS formula, j->>'threshold_green' AS threshold_green,
  j->>'threshold_yellow' AS threshold_yellow, j->>'threshold_red' AS threshold_red, j->>'owner_team' AS owner_team,
  j->>'description' AS description
FROM f
