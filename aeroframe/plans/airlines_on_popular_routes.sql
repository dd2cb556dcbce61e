WITH p AS (SELECT src_airport, dest_airport, COUNT(*) AS trips FROM n_route GROUP BY src_airport, dest_airport),
w AS (SELECT * FROM p WHERE trips = (SELECT MAX(trips) FROM p)),
c AS (SELECT DISTINCT r.src_airport, r.dest_airport, r.airline, r.airline_id
      FROM n_route r JOIN w ON w.src_airport = r.src_airport AND w.dest_airport = r.dest_airport)
SELECT c.src_airport, c.dest_airport, c.airline, c.airline_id, a.name AS airline_name
FROM c LEFT JOIN n_airline a ON a.airline_id = c.airline_id
