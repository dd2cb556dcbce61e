WITH cells AS (
  SELECT 'airline' AS table_name, column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM airline) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
  UNION ALL
  SELECT 'airport', column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM airport) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
  UNION ALL
  SELECT 'route', column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM route) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
  UNION ALL
  SELECT 'plane', column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM plane) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) AS total,
       count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v = chr(92) || 'N') AS marker_cells,
       count(*) FILTER (WHERE v = 'null') AS null_words,
       count(*) FILTER (WHERE v = '-') AS dashes,
       count(*) FILTER (WHERE v = 'N/A') AS na_cells,
       count(*) FILTER (WHERE v = '') AS empties,
       count(*) FILTER (WHERE v NOT IN (chr(92) || 'N', 'null', '-', 'N/A', '')) AS known,
       count(DISTINCT v) FILTER (WHERE v NOT IN (chr(92) || 'N', 'null', '-', 'N/A', '')) AS distinct_known
FROM cells GROUP BY table_name, column_name
