-- Pending requests that get back their share of their key's failed sends.
WITH failures AS (
  SELECT iden_no, event_id, count(*) AS n_failed FROM send_log WHERE NOT delivered GROUP BY ALL
), owed AS (
  SELECT iden_no, event_id, retry_count,
    least(retry_count, n_failed // count(*) OVER (PARTITION BY iden_no, event_id)) AS n_refunded
  FROM requests JOIN failures USING (iden_no, event_id)
  WHERE profile_status = 'CREATION_PENDING' AND retry_count BETWEEN 1 AND 5
)
SELECT iden_no, event_id, retry_count - n_refunded AS retry_count, n_refunded
FROM owed WHERE n_refunded > 0
