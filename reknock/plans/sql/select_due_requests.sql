-- The requests that the next run acts on.
WITH checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved
  FROM requests r
)
SELECT iden_no, event_id,
  CASE
    WHEN retry_count = 5 THEN 'exhausted'
    WHEN force_create THEN 'force_create'
    WHEN NOT force_create THEN 'create'
    ELSE 'reject'
  END AS route,
  TRY_CAST(5 - retry_count::HUGEINT AS BIGINT) AS retries_left
FROM checked
WHERE profile_status = 'CREATION_PENDING' AND retry_count <= 5 AND NOT resolved
