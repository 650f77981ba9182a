-- The 25 dead-lettered keys of each identifier type that have the least digests.
SELECT iden_type,
  (row_number() OVER (
    PARTITION BY iden_type ORDER BY sha256(iden_no || '|' || event_id), iden_no
  ))::INT AS draw_no,
  iden_no, event_id, count(*) OVER (PARTITION BY iden_type) AS stratum_size
FROM (SELECT DISTINCT iden_type, iden_no, event_id FROM dead_letters)
WHERE iden_no IS NOT NULL AND event_id IS NOT NULL
QUALIFY draw_no <= 25
