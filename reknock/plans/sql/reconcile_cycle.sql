-- Each request's state after one run, and what the run did with it.
WITH checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved,
    EXISTS (
      SELECT 1 FROM dead_letters d WHERE d.iden_no = r.iden_no AND d.event_id = r.event_id
    ) AS recorded
  FROM requests r
), decided AS (
  SELECT *,
    CASE
      WHEN resolved THEN 'resolved'
      WHEN profile_status = 'CREATION_PENDING' AND retry_count < 5 THEN
        CASE force_create WHEN true THEN 'force_create' WHEN false THEN 'create' ELSE 'reject' END
      WHEN profile_status = 'CREATION_PENDING' AND retry_count = 5 THEN
        CASE WHEN recorded THEN 'already_recorded' ELSE 'dead_letter' END
      ELSE 'untouched'
    END AS outcome,
    outcome IN ('create', 'force_create', 'reject') AS retried,
    TIMESTAMPTZ '2024-02-23 05:00:00.123456+00' AS clock
  FROM checked
)
SELECT iden_no, event_id,
  CASE WHEN resolved THEN 'CREATION_SUCCESS' ELSE profile_status END AS profile_status,
  CASE WHEN retried THEN retry_count + 1 ELSE retry_count END AS retry_count,
  force_create,
  CASE WHEN resolved THEN clock + INTERVAL 7 HOUR WHEN retried THEN clock ELSE updated_at END
    AS updated_at,
  outcome
FROM decided
