-- Delivered messages per local month and kind, and those that came after the profile.
WITH profiles AS (
  SELECT iden_no, min(created_at) AS profile_at FROM profile_index GROUP BY iden_no
), sends AS (
  SELECT *, attempted_at > profile_at AS needless
  FROM send_log LEFT JOIN profiles USING (iden_no) WHERE delivered
)
SELECT strftime(make_timestamp(epoch_us(attempted_at)) + INTERVAL 7 HOUR, '%Y-%m') AS run_month,
  message_name, count(*) AS n_sends, count(*) FILTER (needless) AS n_needless,
  count(*) FILTER (needless AND event_id IS NULL) AS n_keyless,
  count(DISTINCT iden_no) FILTER (needless) AS n_identifiers
FROM sends
GROUP BY ALL
