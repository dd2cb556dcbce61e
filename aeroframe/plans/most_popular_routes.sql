WITH p AS (SELECT src_airport, dest_airport, COUNT(*) AS trips FROM n_route GROUP BY src_airport, dest_airport),
w AS (SELECT * FROM p WHERE trips = (SELECT MAX(trips) FROM p))
SELECT s.name AS src_airport_name, w.src_airport, s.airport_id AS src_airport_id,
       d.name AS dest_airport_name, w.dest_airport, d.airport_id AS dest_airport_id, w.trips
FROM w LEFT JOIN n_airport s ON s.iata = w.src_airport LEFT JOIN n_airport d ON d.iata = w.dest_airport
