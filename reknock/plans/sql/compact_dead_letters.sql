-- Dead letters folded by all that they copied from the request.
SELECT iden_no, event_id, event_name, x_correlation_id, iden_type, iden_subtype,
  title, first_name, last_name, birth_date, force_create,
  min(created_at) AS created_at, max(updated_at) AS updated_at, count(*) AS copies
FROM dead_letters
GROUP BY ALL
