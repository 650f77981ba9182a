-- Nulls, distinct values, blanks and the longest text of every input column.
WITH cells AS (
  SELECT 'requests' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM requests)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'profile_index' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM profile_index)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'dead_letters' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dead_letters)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), described AS (
  SELECT 'requests' AS table_name, column_name, column_type FROM (DESCRIBE requests)
  UNION ALL
  SELECT 'profile_index' AS table_name, column_name, column_type FROM (DESCRIBE profile_index)
  UNION ALL
  SELECT 'dead_letters' AS table_name, column_name, column_type FROM (DESCRIBE dead_letters)
)
SELECT d.table_name, d.column_name, count(c.column_name) AS n_rows,
  count(c.column_name) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct,
  CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (trim(cell, ' ') = '') END AS n_blank,
  CASE WHEN column_type = 'VARCHAR' THEN max(length(cell)) END AS max_length
FROM described d LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY d.table_name, d.column_name, column_type
