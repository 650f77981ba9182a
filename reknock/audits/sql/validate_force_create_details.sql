-- The unfit details of pending forced requests.
WITH details AS (
  SELECT iden_no, event_id, unnest(['first_name', 'last_name', 'birth_date']) AS field_name,
    unnest([first_name, last_name, birth_date]) AS field_value
  FROM requests WHERE profile_status = 'CREATION_PENDING' AND force_create
), judged AS (
  SELECT *,
    CASE
      WHEN coalesce(trim(field_value, ' '), '') = '' THEN 'missing'
      WHEN field_name <> 'birth_date' THEN NULL
      WHEN NOT regexp_full_match(field_value, '\d{4}-\d\d-\d\d') OR field_value < '0001'
        OR TRY_CAST(field_value AS DATE) IS NULL THEN 'not_a_date'
      WHEN field_value > '2024-02-23' THEN 'in_future'
    END AS problem
  FROM details
)
SELECT iden_no, event_id, field_name, problem, field_value FROM judged WHERE problem IS NOT NULL
