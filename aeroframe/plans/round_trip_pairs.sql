WITH p AS (SELECT src_airport, dest_airport, COUNT(*) AS n FROM n_route GROUP BY src_airport, dest_airport)
SELECT ab.src_airport AS airport_a, ab.dest_airport AS airport_b, ab.n AS routes_ab, ba.n AS routes_ba
FROM p ab JOIN p ba ON ba.src_airport = ab.dest_airport AND ba.dest_airport = ab.src_airport
WHERE ab.src_airport < ab.dest_airport
