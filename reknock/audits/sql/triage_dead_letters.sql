-- What became of each dead letter's person or request.
WITH profiles AS (
  SELECT iden_no, min(created_at) AS profile_at FROM profile_index GROUP BY iden_no
), queued AS (
  SELECT iden_no, event_id,
    min(retry_count) FILTER (profile_status = 'CREATION_PENDING') AS least_counter
  FROM requests GROUP BY ALL
)
SELECT d.iden_no, d.event_id, d.created_at,
  CASE
    WHEN p.iden_no IS NOT NULL THEN 'recovered'
    WHEN d.iden_no IS NULL OR d.event_id IS NULL THEN 'no_key'
    WHEN q.iden_no IS NULL THEN 'orphan'
    WHEN least_counter < 5 THEN 'retrying'
    WHEN least_counter = 5 THEN 'exhausted'
    ELSE 'inactive'
  END AS finding,
  profile_at
FROM dead_letters d
LEFT JOIN profiles p ON p.iden_no = d.iden_no
LEFT JOIN queued q ON q.iden_no = d.iden_no AND q.event_id = d.event_id
