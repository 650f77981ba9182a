-- The queue with dead-lettered requests that still lack a profile pending again.
WITH redriven AS (
  SELECT DISTINCT iden_no, event_id FROM dead_letters ANTI JOIN profile_index USING (iden_no)
  WHERE iden_no IS NOT NULL AND event_id IS NOT NULL
), actions AS (
  SELECT r.iden_no, r.event_id, profile_status, retry_count, updated_at,
    CASE WHEN d.iden_no IS NULL OR profile_status = 'CREATION_SUCCESS' THEN 'kept' ELSE 'reset' END
      AS redrive_action
  FROM requests r LEFT JOIN redriven d ON d.iden_no = r.iden_no AND d.event_id = r.event_id
  UNION ALL
  SELECT iden_no, event_id, NULL, NULL, NULL, 'inserted'
  FROM redriven ANTI JOIN requests USING (iden_no, event_id)
)
SELECT * FROM actions WHERE redrive_action = 'kept'
UNION ALL
SELECT iden_no, event_id, 'CREATION_PENDING', 0, TIMESTAMPTZ '2024-02-23 05:00:00.123456+00',
  redrive_action
FROM actions WHERE redrive_action <> 'kept'
