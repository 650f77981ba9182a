-- The numbered happenings of every dead-lettered request.
WITH profiles AS (
  SELECT iden_no, min(created_at) AS profile_at FROM profile_index GROUP BY iden_no
), keys AS (
  SELECT DISTINCT iden_no, event_id FROM dead_letters
), happenings AS (
  SELECT iden_no, event_id, 'queued' AS kind, created_at AS happened_at FROM requests
  UNION ALL
  SELECT iden_no, event_id, if(delivered, 'sent', 'send_failed'), attempted_at FROM send_log
  UNION ALL
  SELECT iden_no, event_id, 'dead_lettered', created_at FROM dead_letters
  UNION ALL
  SELECT iden_no, event_id, 'profile_created', profile_at FROM keys JOIN profiles USING (iden_no)
)
SELECT iden_no, event_id,
  row_number() OVER (
    PARTITION BY iden_no, event_id
    ORDER BY happened_at,
      list_position(['queued', 'send_failed', 'sent', 'dead_lettered', 'profile_created'], kind)
  ) AS step_no,
  kind, happened_at
FROM happenings JOIN keys USING (iden_no, event_id)
WHERE happened_at IS NOT NULL
