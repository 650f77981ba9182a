-- What each accepted call's run does. With a fixed index, only the first run resolves anything.
WITH bodies AS (
  SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*[{]') THEN body END AS doc
  FROM run_triggers
), calls AS (
  SELECT trigger_id, received_at,
    CASE WHEN json_type(doc, '$.event_name') = 'VARCHAR'
      THEN json_extract_string(doc, '$.event_name') END AS event_name
  FROM bodies
), runs AS (
  SELECT *, row_number() OVER (ORDER BY received_at, trigger_id) - 1 AS earlier
  FROM calls WHERE event_name = 'COMPAREGRADE'
), checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved,
    EXISTS (
      SELECT 1 FROM dead_letters d WHERE d.iden_no = r.iden_no AND d.event_id = r.event_id
    ) AS recorded
  FROM requests r
), due AS (
  SELECT force_create, recorded, iden_no IS NULL OR event_id IS NULL AS keyless,
    5 - retry_count::HUGEINT AS tries,
    min(5 - retry_count::HUGEINT) OVER (PARTITION BY iden_no, event_id) AS key_tries
  FROM checked
  WHERE profile_status = 'CREATION_PENDING' AND retry_count <= 5 AND NOT resolved
)
SELECT trigger_id, received_at,
  (SELECT count(*) FROM checked
    WHERE earlier = 0 AND resolved AND profile_status IS DISTINCT FROM 'CREATION_SUCCESS')
    AS newly_resolved,
  (SELECT count(*) FROM due WHERE earlier < tries AND NOT force_create) AS creates,
  (SELECT count(*) FROM due WHERE earlier < tries AND force_create) AS force_creates,
  (SELECT count(*) FROM due WHERE earlier < tries AND force_create IS NULL) AS rejects,
  (SELECT count(*) FROM due
    WHERE CASE WHEN keyless THEN earlier >= tries
      ELSE earlier = tries AND tries = key_tries AND NOT recorded END)
    AS new_dead_letters
FROM runs
