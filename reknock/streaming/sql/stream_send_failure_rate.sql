-- Sends and failures per minute, sliding by half a minute.
WITH placed AS (
  SELECT *, time_bucket(INTERVAL 30 SECOND, attempted_at) - to_seconds(unnest([0, 30]))
    AS window_start
  FROM send_log
)
SELECT window_start, count(*) AS n_attempts, count(*) FILTER (NOT delivered) AS n_failed,
  n_failed / n_attempts AS failure_rate, max(latency_ms) AS max_latency_ms,
  4 * n_failed > n_attempts AS alert
FROM placed
GROUP BY window_start
