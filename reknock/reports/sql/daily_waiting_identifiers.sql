-- Identifiers that start to wait, get a profile and still wait, for every local day.
WITH openings AS (
  SELECT iden_no, min(make_timestamp(epoch_us(created_at)) + INTERVAL 7 HOUR)::DATE AS opens
  FROM requests WHERE iden_no IS NOT NULL AND created_at IS NOT NULL GROUP BY iden_no
), links AS (
  SELECT iden_no, min(make_timestamp(epoch_us(created_at)) + INTERVAL 7 HOUR)::DATE AS linked
  FROM profile_index WHERE created_at IS NOT NULL GROUP BY iden_no
), moves AS (
  SELECT opens AS report_day, 1 AS step FROM openings
  UNION ALL
  SELECT greatest(opens, linked), -1 FROM openings JOIN links USING (iden_no)
), calendar AS (
  SELECT unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE
    AS report_day
  FROM moves
), daily AS (
  SELECT report_day, count(*) FILTER (step = 1) AS n_opened, count(*) FILTER (step = -1) AS n_closed
  FROM calendar LEFT JOIN moves USING (report_day) GROUP BY report_day
)
SELECT *, (sum(n_opened - n_closed) OVER (ORDER BY report_day))::BIGINT AS n_waiting FROM daily
