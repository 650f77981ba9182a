-- Pending requests, and how many of them fail all their remaining tries at past rates.
WITH checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved
  FROM requests r
), used AS (
  SELECT retry_count, profile_status,
    resolved OR profile_status IS NOT DISTINCT FROM 'CREATION_SUCCESS' AS served
  FROM checked WHERE retry_count BETWEEN 0 AND 5
), tries AS (
  SELECT k,
    (SELECT count(*) FROM used
      WHERE retry_count = k AND profile_status = 'CREATION_PENDING' AND NOT served) AS n_pending,
    (SELECT count(*) FROM used WHERE retry_count = k AND served)
      / greatest((SELECT count(*) FROM used WHERE retry_count >= k), 1) AS rate
  FROM range(6) counters (k)
)
SELECT (5 - k)::INT AS runs_ahead, n_pending,
  n_pending * coalesce((SELECT product(1 - rate) FROM tries later WHERE later.k > t.k), 1)
    AS expected_exhausted
FROM tries t
