-- How many requests of each upstream call are done, have failed or are open.
WITH checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved,
    EXISTS (
      SELECT 1 FROM dead_letters d WHERE d.iden_no = r.iden_no AND d.event_id = r.event_id
    ) AS recorded
  FROM requests r
), judged AS (
  SELECT x_correlation_id, created_at,
    CASE
      WHEN resolved OR profile_status = 'CREATION_SUCCESS' THEN 'done'
      WHEN recorded OR profile_status = 'CREATION_FAILED' THEN 'failed'
      ELSE 'open'
    END AS state
  FROM checked WHERE x_correlation_id IS NOT NULL
)
SELECT x_correlation_id, count(*) AS n_requests, count(*) FILTER (state = 'done') AS n_done,
  count(*) FILTER (state = 'failed') AS n_failed, count(*) FILTER (state = 'open') AS n_open,
  min(created_at) AS first_created_at
FROM judged
GROUP BY x_correlation_id
