-- The fate of each retry message with a sender that needs an identifier and a type.
WITH checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved
  FROM requests r
), sent AS (
  SELECT *,
    CASE
      WHEN coalesce(iden_no, '') = '' THEN 'no identifier'
      WHEN iden_type IS NULL THEN 'no type'
    END AS error_text
  FROM checked
)
SELECT iden_no, event_id,
  CASE WHEN force_create THEN 'profile.force_create' ELSE 'profile.create' END AS message_name,
  error_text IS NULL AS delivered, error_text, retry_count + 1 AS retry_count
FROM sent
WHERE profile_status = 'CREATION_PENDING' AND retry_count < 5
  AND force_create IS NOT NULL AND NOT resolved
