-- The route of every arriving request.
WITH arrivals AS (
  SELECT *,
    row_number() OVER (PARTITION BY iden_no, event_id ORDER BY received_at, arrival_id) AS turn
  FROM request_feed
)
SELECT arrival_id, iden_no, event_id,
  CASE
    WHEN coalesce(iden_no, '') = '' OR coalesce(event_id, '') = '' THEN 'invalid'
    WHEN EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = a.iden_no) THEN 'has_profile'
    WHEN EXISTS (SELECT 1 FROM requests r WHERE r.iden_no = a.iden_no AND r.event_id = a.event_id)
      THEN 'already_queued'
    WHEN turn > 1 THEN 'repeat'
    ELSE 'new'
  END AS route
FROM arrivals a
