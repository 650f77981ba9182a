-- The one sendable request that speaks for each identifier.
WITH checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved
  FROM requests r
)
SELECT iden_no, event_id, created_at,
  CASE WHEN force_create THEN 'profile.force_create' ELSE 'profile.create' END AS message_name,
  count(*) OVER (PARTITION BY iden_no) AS n_covered
FROM checked
WHERE profile_status = 'CREATION_PENDING' AND retry_count < 5
  AND force_create IS NOT NULL AND NOT resolved AND iden_no IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY iden_no ORDER BY force_create DESC, created_at DESC NULLS LAST, event_id NULLS LAST
) = 1
