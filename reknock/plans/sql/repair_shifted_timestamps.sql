-- The queue's update times with the shift taken out of those of resolved requests.
WITH mended AS (
  SELECT iden_no, event_id, profile_status,
    coalesce(profile_status = 'CREATION_SUCCESS', false) AND updated_at IS NOT NULL AS repaired,
    CASE WHEN repaired THEN updated_at - INTERVAL 7 HOUR ELSE updated_at END AS true_time
  FROM requests
)
SELECT iden_no, event_id, profile_status, true_time AS updated_at,
  strftime(make_timestamp(epoch_us(true_time)) + INTERVAL 7 HOUR, '%Y-%m-%dT%H:%M:%S.%f+07:00')
    AS updated_text,
  repaired
FROM mended
