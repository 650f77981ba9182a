-- Requests with several messages on one local day.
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
)
SELECT iden_no, event_id,
  (make_timestamp(epoch_us(published_at)) + INTERVAL 7 HOUR)::DATE AS run_day,
  count(*) AS n_messages, count(*) - count(DISTINCT payload) AS n_stale,
  min(published_at) AS first_at, max(published_at) AS last_at
FROM subjects
WHERE iden_no IS NOT NULL AND event_id <> 'None'
GROUP BY ALL
HAVING count(*) > 1
