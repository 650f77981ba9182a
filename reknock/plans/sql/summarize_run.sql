-- The next run's outcomes, with zeros for those that no request has.
WITH checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved,
    EXISTS (
      SELECT 1 FROM dead_letters d WHERE d.iden_no = r.iden_no AND d.event_id = r.event_id
    ) AS recorded
  FROM requests r
), decided AS (
  SELECT iden_no,
    CASE
      WHEN resolved AND profile_status = 'CREATION_SUCCESS' THEN 'restamped'
      WHEN resolved THEN 'newly_resolved'
      WHEN profile_status = 'CREATION_PENDING' AND retry_count < 5 THEN
        CASE force_create WHEN true THEN 'force_create' WHEN false THEN 'create' ELSE 'reject' END
      WHEN profile_status = 'CREATION_PENDING' AND retry_count = 5 THEN
        CASE WHEN recorded THEN 'already_recorded' ELSE 'dead_letter' END
      ELSE 'untouched'
    END AS outcome
  FROM checked
), outcomes AS (
  SELECT unnest(['restamped', 'newly_resolved', 'create', 'force_create', 'reject',
    'already_recorded', 'dead_letter', 'untouched']) AS outcome
)
SELECT o.outcome, count(d.outcome) AS n_requests, count(DISTINCT iden_no) AS n_identifiers
FROM outcomes o LEFT JOIN decided d ON d.outcome = o.outcome
GROUP BY o.outcome
