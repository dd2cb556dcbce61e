SELECT src_airport AS code, COUNT(*) AS departures FROM n_route GROUP BY src_airport
