WITH r AS (SELECT * FROM n_route WHERE airline_id IN (SELECT airline_id FROM n_airline)),
s AS (
  SELECT airline_id, COUNT(*) AS routes,
         COUNT(DISTINCT CASE WHEN src_airport IS NOT NULL AND dest_airport IS NOT NULL THEN [src_airport, dest_airport] END) AS pairs,
         COUNT(*) FILTER (WHERE stops = 0) AS direct_routes,
         COUNT(*) FILTER (WHERE codeshare = 'Y') AS codeshare_routes
  FROM r GROUP BY airline_id
),
p AS (
  SELECT airline_id, COUNT(DISTINCT code) AS airports
  FROM (SELECT airline_id, src_airport AS code FROM r UNION ALL SELECT airline_id, dest_airport FROM r) e
  GROUP BY airline_id
)
SELECT s.airline_id, a.name, s.routes, s.pairs, COALESCE(p.airports, 0) AS airports, s.direct_routes, s.codeshare_routes
FROM s JOIN n_airline a ON a.airline_id = s.airline_id LEFT JOIN p ON p.airline_id = s.airline_id
