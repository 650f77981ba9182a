-- The dead letters as an export must give them back, with their time's text and their folder.
SELECT *,
  strftime(make_timestamp(epoch_us(created_at)) + INTERVAL 7 HOUR, '%Y-%m-%dT%H:%M:%S.%f+07:00')
    AS created_text,
  coalesce(strftime(make_timestamp(epoch_us(created_at)) + INTERVAL 7 HOUR, '%Y-%m'), 'unknown')
    AS export_month
FROM dead_letters
