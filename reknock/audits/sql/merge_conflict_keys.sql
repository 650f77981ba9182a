-- Request keys that the queue joined to the index would hold more than once.
WITH queued AS (
  SELECT iden_no, event_id, count(*) AS request_rows FROM requests
  WHERE event_id IS NOT NULL GROUP BY ALL
), indexed AS (
  SELECT iden_no, count(*) AS index_rows FROM profile_index GROUP BY ALL
)
SELECT iden_no, event_id, request_rows, index_rows, request_rows * index_rows AS source_rows
FROM queued JOIN indexed USING (iden_no)
WHERE source_rows > 1
