SELECT dest_airport AS code, COUNT(*) AS arrivals FROM n_route GROUP BY dest_airport
