-- Request keys whose retries counted, sends tried and sends delivered are not all equal.
WITH counters AS (
  SELECT iden_no, event_id, sum(retry_count)::BIGINT AS counted FROM requests
  WHERE retry_count > 0 GROUP BY ALL
), sends AS (
  SELECT iden_no, event_id, count(*) AS tried, count(*) FILTER (delivered) AS arrived
  FROM send_log GROUP BY ALL
)
SELECT iden_no, event_id, coalesce(counted, 0) AS n_counted, coalesce(tried, 0) AS n_attempts,
  coalesce(arrived, 0) AS n_delivered,
  CASE
    WHEN n_counted > n_attempts THEN 'counted_unsent'
    WHEN n_counted < n_attempts THEN 'sent_uncounted'
    ELSE 'failed_sends'
  END AS finding
FROM counters FULL JOIN sends USING (iden_no, event_id)
WHERE iden_no IS NOT NULL AND event_id IS NOT NULL
  AND (n_counted <> n_attempts OR n_attempts <> n_delivered)
