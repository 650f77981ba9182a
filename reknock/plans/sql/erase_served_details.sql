-- Every row of the three tables, without the details of identifiers that have a profile.
WITH documents AS (
  SELECT CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]') THEN payload END AS doc
  FROM topic_messages
), messages AS (
  SELECT json_type(doc, '$.event_parameter.profile_force_create_info') = 'OBJECT' AS has_details,
    [
      CASE WHEN json_type(doc, path) = 'VARCHAR' THEN json_extract_string(doc, path) END
      FOR path IN [
        '$.event_parameter.profile_value',
        '$.event_id',
        '$.event_parameter.profile_force_create_info.title',
        '$.event_parameter.profile_force_create_info.first_name',
        '$.event_parameter.profile_force_create_info.last_name',
        '$.event_parameter.profile_force_create_info.birth_date'
      ]
    ] AS field
  FROM documents
), kept AS (
  SELECT 'requests' AS table_name, iden_no, event_id, title, first_name, last_name, birth_date,
    true AS has_details
  FROM requests
  UNION ALL
  SELECT 'dead_letters', iden_no, event_id, title, first_name, last_name, birth_date, true
  FROM dead_letters
  UNION ALL
  SELECT 'topic_messages', field[1], field[2], field[3], field[4], field[5], field[6], has_details
  FROM messages
), judged AS (
  SELECT *,
    has_details IS TRUE
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = kept.iden_no) AS erased
  FROM kept
)
SELECT table_name, iden_no, event_id,
  CASE WHEN NOT erased THEN title END AS title,
  CASE WHEN NOT erased THEN first_name END AS first_name,
  CASE WHEN NOT erased THEN last_name END AS last_name,
  CASE WHEN NOT erased THEN birth_date END AS birth_date,
  erased
FROM judged
