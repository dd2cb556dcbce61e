WITH e AS (SELECT DISTINCT src_airport_id AS src, dest_airport_id AS dst FROM n_route
       WHERE src_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL)
SELECT e2.dst AS airport_id, COUNT(DISTINCT e2.src) AS via
FROM e e1 JOIN e e2 ON e2.src = e1.dst
WHERE e1.src = 1 AND e1.dst <> 1 AND e2.dst <> 1 AND e2.dst <> e2.src
  AND e2.dst NOT IN (SELECT dst FROM e WHERE src = 1)
GROUP BY e2.dst
