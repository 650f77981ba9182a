-- The JSON message of every unresolved request that has retries left and a flag.
WITH checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved
  FROM requests r
)
SELECT iden_no, event_id,
  json_object(
    'event_id', coalesce(event_id, 'None'),
    'event_name', CASE WHEN force_create THEN 'profile.force_create' ELSE 'profile.create' END,
    'event_timestamp', '2024-02-23T12:00:00.123456+07:00',
    'x_correlation_id', coalesce(x_correlation_id, 'None'),
    'event_parameter', CASE
      WHEN force_create THEN json_object(
        'profile_value', iden_no, 'profile_type', iden_type, 'profile_subtype', iden_subtype,
        'profile_force_create_info', struct_pack(title, first_name, last_name, birth_date)
      )
      ELSE json_object('profile_value', iden_no, 'profile_type', iden_type)
    END
  )::VARCHAR AS payload
FROM checked
WHERE profile_status = 'CREATION_PENDING' AND retry_count < 5
  AND force_create IS NOT NULL AND NOT resolved
