-- Requests with five sends or more, and the time of their fifth.
SELECT iden_no, event_id, count(*) AS n_attempts, count(*) FILTER (delivered) AS n_delivered,
  list(attempted_at ORDER BY attempted_at)[5] AS spent_at, max(attempted_at) AS last_at
FROM send_log
WHERE iden_no IS NOT NULL AND event_id IS NOT NULL
GROUP BY iden_no, event_id
HAVING count(*) >= 5
