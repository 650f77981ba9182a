-- One current link per identifier of the index or its feed.
WITH stored AS (
  SELECT iden_no, min(created_at) AS first_at,
    first(profile_id ORDER BY created_at DESC NULLS LAST, profile_id DESC NULLS LAST) AS latest
  FROM profile_index WHERE iden_no IS NOT NULL GROUP BY iden_no
), fed AS (
  SELECT iden_no, min(created_at) AS first_at,
    first(profile_id ORDER BY received_at DESC, entry_id DESC) AS latest
  FROM index_feed WHERE iden_no IS NOT NULL GROUP BY iden_no
)
SELECT coalesce(f.iden_no, s.iden_no) AS iden_no,
  CASE WHEN f.iden_no IS NULL THEN s.latest ELSE f.latest END AS profile_id,
  least(s.first_at, f.first_at) AS first_created_at,
  CASE WHEN s.iden_no IS NULL THEN 'inserted' WHEN f.iden_no IS NULL THEN 'kept' ELSE 'updated' END
    AS merge_action
FROM stored s FULL JOIN fed f ON f.iden_no = s.iden_no
