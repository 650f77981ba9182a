-- Unbroken series of half minutes in which more than a quarter of the sends failed.
WITH sends AS (
  SELECT *, time_bucket(INTERVAL 30 SECOND, attempted_at) AS slot FROM send_log
), bad_slots AS (
  SELECT slot, epoch(slot) - lag(epoch(slot)) OVER (ORDER BY slot) > 30 AS after_break
  FROM sends GROUP BY slot HAVING 4 * count(*) FILTER (NOT delivered) > count(*)
), outages AS (
  SELECT slot, count(*) FILTER (after_break) OVER (ORDER BY slot) AS outage FROM bad_slots
)
SELECT min(attempted_at) FILTER (NOT delivered) AS started_at,
  max(attempted_at) FILTER (NOT delivered) AS ended_at,
  count(*) AS n_attempts, count(*) FILTER (NOT delivered) AS n_failed,
  count(DISTINCT (iden_no, event_id))
    FILTER (NOT delivered AND iden_no IS NOT NULL AND event_id IS NOT NULL) AS n_requests
FROM sends JOIN outages USING (slot)
GROUP BY outage
