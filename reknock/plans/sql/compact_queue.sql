-- The most advanced row of each whole key, and every row without one.
WITH states AS (
  SELECT iden_no, event_id, profile_status IS NOT DISTINCT FROM 'CREATION_SUCCESS' AS succeeded,
    retry_count, created_at
  FROM requests
)
SELECT *, count(*) OVER (PARTITION BY iden_no, event_id) AS copies
FROM states
WHERE iden_no IS NOT NULL AND event_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY iden_no, event_id
  ORDER BY succeeded DESC, retry_count DESC NULLS LAST, created_at NULLS LAST
) = 1
UNION ALL
SELECT *, 1 FROM states WHERE iden_no IS NULL OR event_id IS NULL
