-- The fields of each message that is a JSON object.
WITH messages AS (
  SELECT DISTINCT message_id, published_at, payload,
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]') THEN payload END AS doc
  FROM topic_messages
), levels AS (
  SELECT *, json_extract(doc, '$.event_parameter') AS parameter,
    json_extract(doc, '$.event_parameter.profile_force_create_info') AS person,
    json_extract_string(doc, '$.event_timestamp') AS time_text
  FROM messages WHERE doc IS NOT NULL
)
SELECT message_id, published_at,
  CASE WHEN json_type(doc, '$.event_id') = 'VARCHAR'
    THEN json_extract_string(doc, '$.event_id') END AS event_id,
  CASE WHEN json_type(doc, '$.event_name') = 'VARCHAR'
    THEN json_extract_string(doc, '$.event_name') END AS event_name,
  CASE WHEN regexp_full_match(time_text,
    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
    THEN TRY_CAST(time_text AS TIMESTAMPTZ) END AS event_timestamp,
  CASE WHEN json_type(doc, '$.x_correlation_id') = 'VARCHAR'
    THEN json_extract_string(doc, '$.x_correlation_id') END AS x_correlation_id,
  CASE WHEN json_type(parameter, '$.profile_value') = 'VARCHAR'
    THEN json_extract_string(parameter, '$.profile_value') END AS profile_value,
  CASE WHEN json_type(parameter, '$.profile_type') = 'VARCHAR'
    THEN json_extract_string(parameter, '$.profile_type') END AS profile_type,
  CASE WHEN json_type(parameter, '$.profile_subtype') = 'VARCHAR'
    THEN json_extract_string(parameter, '$.profile_subtype') END AS profile_subtype,
  CASE WHEN json_type(person, '$.title') = 'VARCHAR'
    THEN json_extract_string(person, '$.title') END AS title,
  CASE WHEN json_type(person, '$.first_name') = 'VARCHAR'
    THEN json_extract_string(person, '$.first_name') END AS first_name,
  CASE WHEN json_type(person, '$.last_name') = 'VARCHAR'
    THEN json_extract_string(person, '$.last_name') END AS last_name,
  CASE WHEN json_type(person, '$.birth_date') = 'VARCHAR'
    THEN json_extract_string(person, '$.birth_date') END AS birth_date
FROM levels
