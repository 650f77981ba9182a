-- Open requests that runs skip, cannot resolve or cannot send.
WITH judged AS (
  SELECT iden_no, event_id, profile_status, retry_count,
    CASE
      WHEN profile_status IS DISTINCT FROM 'CREATION_PENDING' THEN 'unknown_status'
      WHEN retry_count IS NULL THEN 'no_counter'
      WHEN retry_count > 5 THEN 'over_limit'
      WHEN iden_no IS NULL OR event_id IS NULL THEN 'no_key'
      WHEN force_create IS NULL AND retry_count < 5 THEN 'no_flag'
    END AS reason,
    EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS has_profile
  FROM requests r
  WHERE coalesce(profile_status, '') NOT IN ('CREATION_SUCCESS', 'CREATION_FAILED')
)
SELECT * FROM judged WHERE reason IS NOT NULL AND NOT (has_profile AND event_id IS NOT NULL)
