-- The stored dead letters, and one more for each exhausted request whose key is new.
WITH checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved,
    EXISTS (
      SELECT 1 FROM dead_letters d WHERE d.iden_no = r.iden_no AND d.event_id = r.event_id
    ) AS recorded
  FROM requests r
)
SELECT iden_no, event_id, event_name, x_correlation_id, iden_type, iden_subtype,
  title, first_name, last_name, birth_date, profile_status, max_retry_count, force_create,
  created_at, updated_at
FROM dead_letters
UNION ALL
SELECT iden_no, event_id, event_name, x_correlation_id, iden_type, iden_subtype,
  title, first_name, last_name, birth_date, 'CREATION_FAILED', 5, force_create,
  TIMESTAMPTZ '2024-02-23 05:00:00.123456+00', TIMESTAMPTZ '2024-02-23 05:00:00.123456+00'
FROM checked
WHERE profile_status = 'CREATION_PENDING' AND retry_count = 5 AND NOT resolved AND NOT recorded
