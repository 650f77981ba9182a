-- How late each feed's rows arrive, by the local month of their arrival.
WITH arrivals AS (
  SELECT 'request_feed' AS feed, created_at, received_at FROM request_feed
  UNION ALL
  SELECT 'index_feed', created_at, received_at FROM index_feed
), dated AS (
  SELECT *, (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS lag_seconds,
    date_trunc('month', make_timestamp(epoch_us(received_at)) + INTERVAL 7 HOUR) AS first_day,
    strftime(first_day, '%Y-%m-23 12:00:00+07')::TIMESTAMPTZ AS this_run,
    strftime(first_day - INTERVAL 1 MONTH, '%Y-%m-23 12:00:00+07')::TIMESTAMPTZ AS previous_run
  FROM arrivals
)
SELECT feed, strftime(first_day, '%Y-%m') AS arrival_month, count(*) AS n_rows,
  count(*) FILTER (created_at IS NULL) AS n_undated,
  count(*) FILTER (lag_seconds > 3600) AS n_late,
  count(*) FILTER (created_at <= if(this_run < received_at, this_run, previous_run))
    AS n_missed_run,
  max(lag_seconds) AS max_lag_seconds
FROM dated GROUP BY feed, first_day
