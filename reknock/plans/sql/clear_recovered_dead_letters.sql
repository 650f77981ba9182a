-- The dead letters whose identifier has a profile by now.
SELECT iden_no, event_id, created_at, profile_at
FROM dead_letters
JOIN (SELECT iden_no, min(created_at) AS profile_at FROM profile_index GROUP BY ALL) USING (iden_no)
