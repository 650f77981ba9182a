-- Identifiers that the index knows only under other types than the request gives.
WITH known AS (
  SELECT DISTINCT iden_no, iden_type FROM profile_index WHERE iden_type IS NOT NULL
), unconfirmed AS (
  SELECT iden_no, iden_type AS request_type, count(*) AS n_requests
  FROM requests ANTI JOIN known USING (iden_no, iden_type)
  WHERE event_id IS NOT NULL AND iden_type IS NOT NULL
  GROUP BY ALL
)
SELECT iden_no, request_type, iden_type AS index_type, n_requests
FROM unconfirmed JOIN known USING (iden_no)
