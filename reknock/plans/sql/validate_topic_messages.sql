-- The first fault of each message.
WITH messages AS (
  SELECT DISTINCT message_id, published_at, payload,
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]') THEN payload END AS doc
  FROM topic_messages
), fields AS (
  SELECT *, json_extract_string(doc, '$.event_name') AS name, json_keys(doc) AS top,
    coalesce(json_keys(doc, '$.event_parameter'), []) AS parameter,
    coalesce(json_keys(doc, '$.event_parameter.profile_force_create_info'), []) AS person
  FROM messages
)
SELECT message_id,
  CASE
    WHEN doc IS NULL THEN 'unreadable'
    WHEN name IS NULL OR name NOT IN ('profile.create', 'profile.force_create') THEN 'unknown_name'
    WHEN NOT list_has_all(top, ['event_id', 'event_timestamp', 'x_correlation_id'])
      OR NOT list_has_all(parameter, ['profile_value', 'profile_type'])
      OR name = 'profile.force_create' AND NOT (
        list_contains(parameter, 'profile_subtype')
        AND list_has_all(person, ['title', 'first_name', 'last_name', 'birth_date'])
      ) THEN 'missing_field'
    WHEN coalesce(json_extract_string(doc, '$.event_parameter.profile_value'), '') = ''
      THEN 'no_identifier'
    WHEN coalesce(json_extract_string(doc, '$.event_id'), '') IN ('', 'None') THEN 'no_event_id'
    ELSE 'ok'
  END AS verdict
FROM fields
