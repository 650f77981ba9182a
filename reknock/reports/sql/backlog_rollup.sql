-- The unresolved backlog and its median age, with subtotals.
WITH checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved
  FROM requests r
)
SELECT (3 - grouping(iden_type) - grouping(iden_subtype) - grouping(retry_count))::INT AS depth,
  iden_type, iden_subtype, retry_count, count(*) AS n_requests,
  count(*) FILTER (force_create) AS n_forced, count(DISTINCT iden_no) AS n_identifiers,
  median(epoch_us(TIMESTAMPTZ '2024-02-23 05:00:00.123456+00') - epoch_us(created_at)) / 86400e6
    AS median_age_days
FROM checked
WHERE profile_status = 'CREATION_PENDING' AND NOT resolved
GROUP BY ROLLUP (iden_type, iden_subtype, retry_count)
HAVING count(*) > 0
