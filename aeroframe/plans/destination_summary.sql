SELECT dest_airport, MAX(airline) AS max_airline, COUNT(dest_airport) AS routes
FROM n_route GROUP BY dest_airport ORDER BY routes DESC
