-- Delivered sends and topic messages that lack their counterpart or disagree with it.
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
), judged AS (
  SELECT attempt_id, coalesce(s.message_id, m.message_id) AS message_id,
    CASE
      WHEN m.message_id IS NULL THEN
        CASE WHEN attempted_at >= TIMESTAMPTZ '2023-11-01 00:00:00+00' THEN 'lost' END
      WHEN attempt_id IS NULL THEN 'unlogged'
      WHEN doc IS NULL THEN 'unreadable'
      WHEN m.event_id IS DISTINCT FROM coalesce(s.event_id, 'None')
        OR m.iden_no IS DISTINCT FROM s.iden_no THEN 'wrong_payload'
    END AS finding
  FROM (SELECT * FROM send_log WHERE delivered) s
  FULL JOIN subjects m ON m.message_id = s.message_id
)
SELECT * FROM judged WHERE finding IS NOT NULL
