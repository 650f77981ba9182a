-- Each profile with the least profile that it reaches through shared identifiers.
WITH RECURSIVE spokes AS (
  SELECT DISTINCT profile_id, min(profile_id) OVER (PARTITION BY iden_no) AS hub
  FROM profile_index WHERE iden_no <> '' AND profile_id IS NOT NULL
), edges AS (
  SELECT profile_id AS a, hub AS b FROM spokes UNION SELECT hub, profile_id FROM spokes
), reach (profile_id, origin) AS (
  SELECT DISTINCT profile_id, profile_id FROM profile_index WHERE profile_id IS NOT NULL
  UNION
  SELECT b, origin FROM reach JOIN edges ON a = profile_id WHERE origin < b
), named AS (
  SELECT profile_id, min(origin) AS group_id FROM reach GROUP BY profile_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM named
