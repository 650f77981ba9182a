-- Pending forced requests whose birth date names a past day, but not as Gregorian yyyy-MM-dd.
WITH reordered AS (
  SELECT iden_no, event_id, birth_date AS written_birth_date,
    regexp_replace(split_part(trim(birth_date, ' '), 'T', 1),
      '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1') AS year_first
  FROM requests WHERE profile_status = 'CREATION_PENDING' AND force_create
), converted AS (
  SELECT *,
    CASE WHEN regexp_matches(year_first, '^2[4-9]\d\d-')
      THEN (year_first[:4]::INTEGER - 543) || year_first[5:] ELSE year_first END AS birth_date
  FROM reordered
)
SELECT iden_no, event_id, birth_date, written_birth_date
FROM converted
WHERE regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') AND TRY_CAST(birth_date AS DATE) IS NOT NULL
  AND birth_date BETWEEN '0001-01-01' AND '2024-02-23' AND birth_date <> written_birth_date
