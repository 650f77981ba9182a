-- A new dead-letter table after two runs. The second adds only keys with a null in them.
WITH checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved
  FROM requests r
), exhausted AS (
  SELECT * FROM checked
  WHERE profile_status = 'CREATION_PENDING' AND retry_count = 5 AND NOT resolved
), recorded AS (
  SELECT *, TIMESTAMPTZ '2024-02-23 05:00:00.123456+00' AS clock FROM exhausted
  UNION ALL
  SELECT *, TIMESTAMPTZ '2024-02-24 05:00:00.123456+00' FROM exhausted
  WHERE iden_no IS NULL OR event_id IS NULL
)
SELECT iden_no, event_id, event_name, x_correlation_id, iden_type, iden_subtype,
  title, first_name, last_name, birth_date, 'CREATION_FAILED' AS profile_status,
  5::BIGINT AS max_retry_count, force_create, clock AS created_at, clock AS updated_at
FROM recorded
