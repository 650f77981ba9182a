-- Unbroken series of two or more failed sends of a request.
WITH numbered AS (
  SELECT *, count(*) OVER (PARTITION BY iden_no, event_id) AS n_sends,
    row_number() OVER (PARTITION BY iden_no, event_id ORDER BY attempted_at, attempt_id) AS place,
    row_number() OVER (PARTITION BY iden_no, event_id, delivered ORDER BY attempted_at, attempt_id)
      AS place_in_kind
  FROM send_log WHERE iden_no IS NOT NULL AND event_id IS NOT NULL
)
SELECT first(attempt_id ORDER BY place) AS first_attempt_id, iden_no, event_id,
  min(attempted_at) AS first_at, max(attempted_at) AS last_at, count(*) AS n_failures,
  first(error_text ORDER BY place DESC) AS last_error, max(place) < max(n_sends) AS recovered
FROM numbered
WHERE NOT delivered
GROUP BY iden_no, event_id, place - place_in_kind
HAVING count(*) > 1
