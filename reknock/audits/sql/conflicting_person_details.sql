-- Identifiers whose pending forced requests give more than one value for a detail.
WITH folded AS (
  SELECT iden_no,
    nullif(translate(trim(COLUMNS('^(first_name|last_name|birth_date)$'), ' '),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS '\1'
  FROM requests
  WHERE profile_status = 'CREATION_PENDING' AND force_create AND iden_no IS NOT NULL
)
SELECT iden_no, count(*) AS n_requests, count(DISTINCT first_name) AS n_first_names,
  count(DISTINCT last_name) AS n_last_names, count(DISTINCT birth_date) AS n_birth_dates
FROM folded
GROUP BY iden_no
HAVING greatest(n_first_names, n_last_names, n_birth_dates) > 1
