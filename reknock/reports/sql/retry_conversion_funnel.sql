-- How often a request's n-th delivered message is its last before the profile.
WITH profiles AS (
  SELECT iden_no, min(created_at) AS profile_at FROM profile_index GROUP BY iden_no
), sends AS (
  SELECT *, row_number() OVER request AS send_no, lead(attempted_at) OVER request AS next_at
  FROM send_log WHERE delivered AND iden_no IS NOT NULL AND event_id IS NOT NULL
  WINDOW request AS (PARTITION BY iden_no, event_id ORDER BY attempted_at, attempt_id)
)
SELECT message_name, send_no, count(*) AS n_sends,
  count(*) FILTER (profile_at >= attempted_at AND (next_at IS NULL OR profile_at < next_at))
    AS n_converted,
  n_converted / n_sends AS conversion_rate
FROM sends LEFT JOIN profiles USING (iden_no)
GROUP BY message_name, send_no
