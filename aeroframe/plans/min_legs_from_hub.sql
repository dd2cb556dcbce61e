WITH RECURSIVE e AS (SELECT DISTINCT src_airport_id AS src, dest_airport_id AS dst FROM n_route
       WHERE src_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL),
n AS (SELECT COUNT(*) AS k FROM (SELECT src FROM e UNION SELECT dst FROM e) x),
walk(airport_id, legs) AS (
  SELECT CAST(1 AS BIGINT), 0
  UNION
  SELECT e.dst, walk.legs + 1 FROM walk JOIN e ON e.src = walk.airport_id
  WHERE walk.legs < (SELECT k FROM n)
)
SELECT airport_id, CAST(MIN(legs) AS INTEGER) AS legs FROM walk GROUP BY airport_id
