WITH served AS (SELECT DISTINCT airline_id, src_airport, dest_airport FROM n_route WHERE airline_id IS NOT NULL),
per_pair AS (SELECT src_airport, dest_airport, COUNT(*) AS carriers FROM served GROUP BY src_airport, dest_airport)
SELECT s.airline_id, COUNT(*) AS pairs, COUNT(*) FILTER (WHERE p.carriers > 1) AS shared_pairs,
       CAST(MAX(p.carriers - 1) AS BIGINT) AS max_competitors
FROM served s JOIN per_pair p ON p.src_airport IS NOT DISTINCT FROM s.src_airport AND p.dest_airport IS NOT DISTINCT FROM s.dest_airport
GROUP BY s.airline_id
