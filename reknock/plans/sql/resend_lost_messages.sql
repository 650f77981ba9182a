-- Open requests whose last delivered send is not in the topic as it was logged.
WITH messages AS (
  SELECT DISTINCT message_id, published_at, payload,
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]') THEN payload END AS doc
  FROM topic_messages
), subjects AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.event_parameter.profile_value') = 'VARCHAR'
      THEN json_extract_string(doc, '$.event_parameter.profile_value') END AS iden_no,
    CASE WHEN json_type(doc, '$.event_id') = 'VARCHAR'
      THEN json_extract_string(doc, '$.event_id') END AS event_id
  FROM messages
), last_sends AS (
  SELECT * FROM send_log WHERE delivered
  QUALIFY row_number() OVER (
    PARTITION BY iden_no, event_id ORDER BY attempted_at DESC, attempt_id DESC
  ) = 1
), judged AS (
  SELECT s.iden_no, s.event_id,
    CASE
      WHEN m.message_id IS NULL THEN
        CASE WHEN attempted_at >= TIMESTAMPTZ '2023-11-01 00:00:00+00' THEN 'lost' END
      WHEN doc IS NULL THEN 'unreadable'
      WHEN m.event_id IS DISTINCT FROM s.event_id OR m.iden_no IS DISTINCT FROM s.iden_no
        THEN 'wrong_payload'
    END AS finding
  FROM last_sends s LEFT JOIN subjects m ON m.message_id = s.message_id
)
SELECT iden_no, event_id,
  CASE WHEN force_create THEN 'profile.force_create' ELSE 'profile.create' END AS message_name,
  finding
FROM requests r JOIN judged USING (iden_no, event_id)
WHERE finding IS NOT NULL AND profile_status = 'CREATION_PENDING' AND retry_count <= 5
  AND force_create IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no)
