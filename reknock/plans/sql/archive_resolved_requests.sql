-- What the archive and the queue hold once old successful requests have moved, by month.
SELECT
  CASE
    WHEN profile_status = 'CREATION_SUCCESS' AND created_at < TIMESTAMPTZ '2023-12-01 00:00:00+07'
    THEN 'archive' ELSE 'queue'
  END AS destination,
  coalesce(strftime(make_timestamp(epoch_us(created_at)) + INTERVAL 7 HOUR, '%Y-%m'), 'unknown')
    AS created_month,
  count(*) AS n_requests, count(DISTINCT iden_no) AS n_identifiers
FROM requests
GROUP BY ALL
