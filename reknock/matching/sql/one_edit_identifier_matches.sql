-- Waiting and indexed identifiers that share all before and after at most one character of each.
WITH waiting AS (
  SELECT iden_no, count(*) AS n_requests
  FROM requests r
  WHERE profile_status = 'CREATION_PENDING' AND iden_no <> ''
    AND NOT EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no)
  GROUP BY iden_no
), indexed AS (
  SELECT DISTINCT iden_no FROM profile_index WHERE iden_no <> ''
), cuts AS (
  SELECT *, unnest(range(length(iden_no) + 1)) AS place
  FROM (FROM waiting UNION ALL BY NAME FROM indexed)
), parts AS (
  SELECT *, left(iden_no, place) AS head, substr(iden_no, place + unnest([1, 2])) AS tail
  FROM cuts
)
SELECT DISTINCT w.iden_no, i.iden_no AS index_iden_no, w.n_requests
FROM parts w JOIN parts i USING (head, tail)
WHERE w.n_requests IS NOT NULL AND i.n_requests IS NULL
