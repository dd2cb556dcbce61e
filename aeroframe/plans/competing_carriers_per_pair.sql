SELECT src_airport, dest_airport, COUNT(*) AS routes, COUNT(DISTINCT airline_id) AS carriers
FROM n_route GROUP BY src_airport, dest_airport
