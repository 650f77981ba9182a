-- The queue with every request that has a profile marked successful.
WITH checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved
  FROM requests r
)
SELECT * EXCLUDE (resolved) REPLACE (
  CASE WHEN resolved THEN 'CREATION_SUCCESS' ELSE profile_status END AS profile_status,
  CASE WHEN resolved THEN TIMESTAMPTZ '2024-02-23 12:00:00.123456+00' ELSE updated_at END
    AS updated_at
)
FROM checked
