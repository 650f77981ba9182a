-- Requests with a misspelt status, or pending without a counter, as they are after the repair.
WITH sent AS (
  SELECT iden_no, event_id, count(*) AS n_sends FROM send_log GROUP BY ALL
), respelt AS (
  SELECT iden_no, event_id, profile_status AS former_status, retry_count AS former_retry_count,
    translate(trim(profile_status, ' '),
      'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS capitals,
    CASE WHEN capitals IN ('CREATION_PENDING', 'CREATION_SUCCESS', 'CREATION_FAILED')
      THEN capitals ELSE profile_status END AS status
  FROM requests
)
SELECT iden_no, event_id, status AS profile_status,
  CASE WHEN status = 'CREATION_PENDING' AND former_retry_count IS NULL
    THEN least(coalesce(n_sends, 0), 5) ELSE former_retry_count END AS retry_count,
  former_status, former_retry_count
FROM respelt LEFT JOIN sent USING (iden_no, event_id)
WHERE status <> former_status OR (status = 'CREATION_PENDING' AND former_retry_count IS NULL)
