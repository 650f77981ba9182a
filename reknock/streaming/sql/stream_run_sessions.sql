-- Runs, as series of sends with no pause of more than ten minutes.
WITH paused AS (
  SELECT *, epoch_us(attempted_at) - lag(epoch_us(attempted_at)) OVER (ORDER BY attempted_at)
    > 600000000 AS after_pause
  FROM send_log
), numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (ORDER BY attempted_at) AS run_no FROM paused
)
SELECT min(attempted_at) AS first_at, max(attempted_at) AS last_at, count(*) AS n_attempts,
  count(*) FILTER (NOT delivered) AS n_failed,
  (epoch_us(last_at) - epoch_us(first_at)) / 1e6 / 540 AS limit_share
FROM numbered
GROUP BY run_no
