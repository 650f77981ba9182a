-- The last message delivered before each queued identifier's profile.
WITH profiles AS (
  SELECT iden_no, min(created_at) AS profile_at FROM profile_index GROUP BY iden_no
)
SELECT p.iden_no, profile_at, count(attempt_id) OVER (PARTITION BY p.iden_no) AS n_prior_sends,
  attempt_id, attempted_at, message_name
FROM profiles p
LEFT JOIN send_log s ON s.iden_no = p.iden_no AND delivered AND attempted_at <= profile_at
WHERE profile_at IS NOT NULL AND p.iden_no IN (SELECT iden_no FROM requests)
QUALIFY row_number() OVER (PARTITION BY p.iden_no ORDER BY attempted_at DESC, attempt_id DESC) = 1
