-- Each arriving request's first profile within 720 hours, or whether that time has run out.
WITH answers AS (
  SELECT arrival_id, r.iden_no, r.received_at + INTERVAL 720 HOUR AS deadline,
    CASE WHEN p.received_at <= deadline THEN p.received_at END AS answered_at
  FROM request_feed r
  ASOF LEFT JOIN index_feed p ON p.iden_no = r.iden_no AND r.received_at <= p.received_at
  WHERE r.iden_no IS NOT NULL
), latest AS (
  SELECT max(received_at)
  FROM (SELECT received_at FROM request_feed UNION ALL SELECT received_at FROM index_feed)
)
SELECT arrival_id, iden_no, answered_at,
  CASE
    WHEN answered_at IS NOT NULL THEN 'answered'
    WHEN deadline < (FROM latest) THEN 'timed_out'
    ELSE 'open'
  END AS wait_state
FROM answers
