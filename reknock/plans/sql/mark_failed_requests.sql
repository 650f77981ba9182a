-- The queue with exhausted, dead-lettered requests closed as of their first dead letter.
WITH failures AS (
  SELECT iden_no, event_id, min(created_at) AS failed_at FROM dead_letters GROUP BY ALL
), judged AS (
  SELECT r.*, failed_at,
    coalesce(profile_status = 'CREATION_PENDING' AND retry_count = 5, false)
      AND f.iden_no IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS closed
  FROM requests r LEFT JOIN failures f ON f.iden_no = r.iden_no AND f.event_id = r.event_id
)
SELECT iden_no, event_id,
  CASE WHEN closed THEN 'CREATION_FAILED' ELSE profile_status END AS profile_status, retry_count,
  CASE WHEN closed THEN coalesce(failed_at, updated_at) ELSE updated_at END AS updated_at, closed
FROM judged
