WITH RECURSIVE e AS (SELECT DISTINCT src_airport_id AS src, dest_airport_id AS dst FROM n_route
       WHERE src_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
nodes AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
reach(a, b) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT reach.a, u.dst FROM reach JOIN u ON u.src = reach.b
)
SELECT a AS airport_id, MIN(b) AS group_id FROM reach GROUP BY a
