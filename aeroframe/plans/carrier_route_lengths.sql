WITH l AS (
  SELECT r.airline_id,
         2 * 6371.0 * asin(sqrt(pow(sin((radians(d.latitude) - radians(s.latitude)) / 2), 2)
           + cos(radians(s.latitude)) * cos(radians(d.latitude)) * pow(sin((radians(d.longitude) - radians(s.longitude)) / 2), 2))) AS km
  FROM n_route r
  JOIN n_airport s ON s.airport_id = r.src_airport_id
  JOIN n_airport d ON d.airport_id = r.dest_airport_id
  WHERE r.airline_id IS NOT NULL AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
    AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL
), m AS (SELECT airline_id, COUNT(*) AS routes, CAST(SUM(CAST(round(km * 1000) AS BIGINT)) AS BIGINT) AS metres FROM l GROUP BY airline_id)
SELECT airline_id, routes, metres / 1000.0 AS total_km, metres / 1000.0 / routes AS mean_km FROM m
