-- Stored keys whose identifier and event id each occur among the exhausted requests.
WITH checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved
  FROM requests r
), batch AS (
  SELECT iden_no, event_id FROM checked
  WHERE profile_status = 'CREATION_PENDING' AND retry_count = 5 AND NOT resolved
), stored AS (
  SELECT iden_no, event_id, count(*) AS stored_rows FROM dead_letters GROUP BY ALL
)
SELECT *,
  EXISTS (SELECT 1 FROM batch b WHERE b.iden_no = s.iden_no AND b.event_id = s.event_id)
    AS exact_pair
FROM stored s
WHERE iden_no IN (SELECT iden_no FROM batch) AND event_id IN (SELECT event_id FROM batch)
