-- Calls and accepted calls per local month, silent months included.
WITH bodies AS (
  SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*[{]') THEN body END AS doc
  FROM run_triggers
), calls AS (
  SELECT trigger_id, received_at,
    CASE WHEN json_type(doc, '$.event_name') = 'VARCHAR'
      THEN json_extract_string(doc, '$.event_name') END AS event_name
  FROM bodies
), dated AS (
  SELECT received_at, event_name = 'COMPAREGRADE' AS accepted,
    date_trunc('month', make_timestamp(epoch_us(received_at)) + INTERVAL 7 HOUR) AS first_day
  FROM calls
), months AS (
  SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
  FROM dated
)
SELECT strftime(first_day, '%Y-%m') AS run_month,
  strftime(first_day, '%Y-%m-23 12:00:00+07')::TIMESTAMPTZ AS scheduled_at,
  count(received_at) AS n_calls, count(*) FILTER (accepted) AS n_accepted,
  min(received_at) FILTER (accepted) AS first_accepted_at,
  CASE n_accepted WHEN 0 THEN 'missed' WHEN 1 THEN 'once' ELSE 'repeated' END AS verdict
FROM months LEFT JOIN dated USING (first_day)
GROUP BY first_day
