-- The event name of each call, and whether it starts a run.
WITH bodies AS (
  SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*[{]') THEN body END AS doc
  FROM run_triggers
), calls AS (
  SELECT trigger_id, received_at,
    CASE WHEN json_type(doc, '$.event_name') = 'VARCHAR'
      THEN json_extract_string(doc, '$.event_name') END AS event_name
  FROM bodies
)
SELECT trigger_id, event_name, event_name IS NOT DISTINCT FROM 'COMPAREGRADE' AS accepted
FROM calls
