-- Waiting and indexed identifiers that have the same normal form.
WITH waiting AS (
  SELECT iden_no, count(*) AS n_requests
  FROM requests r
  WHERE profile_status = 'CREATION_PENDING' AND iden_no <> ''
    AND NOT EXISTS (SELECT 1 FROM profile_index p WHERE p.iden_no = r.iden_no)
  GROUP BY iden_no
), indexed AS (
  SELECT DISTINCT iden_no FROM profile_index WHERE iden_no <> ''
), forms AS (
  SELECT iden_no,
    translate(regexp_replace(iden_no, '[ \t-]', '', 'g'),
      'abcdefghijklmnopqrstuvwxyz๐๑๒๓๔๕๖๗๘๙', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789')
      AS normal_form
  FROM (SELECT iden_no FROM waiting UNION ALL SELECT iden_no FROM indexed)
)
SELECT w.iden_no, i.iden_no AS index_iden_no, normal_form, n_requests
FROM (FROM waiting JOIN forms USING (iden_no)) w
JOIN (FROM indexed JOIN forms USING (iden_no)) i USING (normal_form)
WHERE normal_form <> ''
