-- Pending requests whose identifier has the normal form of exactly one other in the index.
WITH forms AS (
  SELECT iden_no,
    translate(regexp_replace(iden_no, '[ \t-]', '', 'g'),
      'abcdefghijklmnopqrstuvwxyz๐๑๒๓๔๕๖๗๘๙', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789')
      AS normal_form
  FROM (SELECT iden_no FROM requests UNION SELECT iden_no FROM profile_index)
), spellings AS (
  SELECT normal_form, min(iden_no) AS spelling
  FROM forms SEMI JOIN profile_index USING (iden_no)
  WHERE normal_form <> ''
  GROUP BY normal_form HAVING count(*) = 1
)
SELECT spelling AS iden_no, event_id, r.iden_no AS misspelt_iden_no
FROM requests r JOIN forms USING (iden_no) JOIN spellings USING (normal_form)
WHERE profile_status = 'CREATION_PENDING' AND r.iden_no <> spelling
