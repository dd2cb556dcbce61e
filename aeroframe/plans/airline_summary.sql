SELECT airline, MAX(dest_airport) AS max_dest, COUNT(dest_airport) AS routes
FROM n_route GROUP BY airline ORDER BY routes DESC
