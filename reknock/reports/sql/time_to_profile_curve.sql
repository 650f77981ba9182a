-- The Kaplan-Meier share of each monthly cohort that still waits after a number of days.
WITH clock AS (
  SELECT TIMESTAMPTZ '2024-02-23 05:00:00.123456+00' AS now
), starts AS (
  SELECT iden_no, min(created_at) AS began FROM requests
  WHERE iden_no IS NOT NULL AND created_at <= (FROM clock) GROUP BY iden_no
), ends AS (
  SELECT iden_no, min(created_at) AS served FROM profile_index
  WHERE created_at <= (FROM clock) GROUP BY iden_no
), waits AS (
  SELECT strftime(make_timestamp(epoch_us(began)) + INTERVAL 7 HOUR, '%Y-%m') AS cohort,
    greatest(epoch_us(coalesce(served, (FROM clock))) - epoch_us(began), 0) // 86400000000
      AS wait_days,
    served
  FROM starts LEFT JOIN ends USING (iden_no)
), daily AS (
  SELECT cohort, wait_days,
    (sum(count(*)) OVER (PARTITION BY cohort ORDER BY wait_days DESC))::BIGINT AS n_at_risk,
    count(served) AS n_served
  FROM waits GROUP BY cohort, wait_days
)
SELECT *,
  product(1 - n_served / n_at_risk) OVER (PARTITION BY cohort ORDER BY wait_days) AS still_waiting
FROM daily WHERE n_served > 0
