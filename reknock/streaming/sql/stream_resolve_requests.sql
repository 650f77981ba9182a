-- The queue once every link of the index feed has resolved its requests.
WITH arrivals AS (
  SELECT iden_no, max(received_at) + INTERVAL 7 HOUR AS stamp FROM index_feed GROUP BY iden_no
)
SELECT r.iden_no, event_id,
  CASE WHEN stamp IS NULL THEN profile_status ELSE 'CREATION_SUCCESS' END AS profile_status,
  retry_count, coalesce(stamp, updated_at) AS updated_at
FROM requests r LEFT JOIN arrivals a ON a.iden_no = if(event_id IS NULL, NULL, r.iden_no)
