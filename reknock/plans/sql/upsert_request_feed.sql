-- The queue with each key's latest arrival added, or applied to its pending rows.
WITH latest AS (
  SELECT * FROM request_feed
  WHERE iden_no <> '' AND event_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY iden_no, event_id ORDER BY received_at DESC, arrival_id DESC
  ) = 1
)
SELECT r.* FROM requests r ANTI JOIN latest f
  ON f.iden_no = r.iden_no AND f.event_id = r.event_id AND r.profile_status = 'CREATION_PENDING'
UNION ALL BY NAME
SELECT f.* EXCLUDE (arrival_id, received_at, created_at),
  r.profile_status, r.retry_count, r.created_at, f.received_at AS updated_at
FROM requests r JOIN latest f
  ON f.iden_no = r.iden_no AND f.event_id = r.event_id AND r.profile_status = 'CREATION_PENDING'
UNION ALL BY NAME
SELECT f.* EXCLUDE (arrival_id, received_at),
  'CREATION_PENDING' AS profile_status, 0 AS retry_count, f.received_at AS updated_at
FROM latest f ANTI JOIN requests r USING (iden_no, event_id)
