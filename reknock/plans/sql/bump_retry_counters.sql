-- The queue with one retry counted on every pending request that had one left.
SELECT * EXCLUDE (retried) REPLACE (
  CASE WHEN retried THEN retry_count + 1 ELSE retry_count END AS retry_count,
  CASE WHEN retried THEN TIMESTAMPTZ '2024-02-23 05:00:00.123456+00' ELSE updated_at END
    AS updated_at
)
FROM (SELECT *, profile_status = 'CREATION_PENDING' AND retry_count < 5 AS retried FROM requests)
