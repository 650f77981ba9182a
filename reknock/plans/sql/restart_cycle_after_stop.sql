-- What one unbroken run saves, counted per request key.
WITH checked AS (
  SELECT *,
    event_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no) AS resolved,
    EXISTS (
      SELECT 1 FROM dead_letters d WHERE d.iden_no = r.iden_no AND d.event_id = r.event_id
    ) AS recorded
  FROM requests r
), decided AS (
  SELECT *, profile_status = 'CREATION_PENDING' AND NOT resolved AS waiting FROM checked
)
SELECT iden_no, event_id, count(*) AS queue_rows,
  count(*) FILTER (resolved OR profile_status = 'CREATION_SUCCESS') AS success_rows,
  max(CASE WHEN waiting AND retry_count < 5 THEN retry_count + 1 ELSE retry_count END)
    AS top_retry_count,
  count(*) FILTER (waiting AND retry_count < 5 AND force_create IS NOT NULL) AS messages,
  count(*) FILTER (waiting AND retry_count = 5 AND NOT recorded) AS new_dead_letters
FROM decided
GROUP BY iden_no, event_id
