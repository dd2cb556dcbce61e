SELECT r.src_airport, r.airline_id, a.name AS airline_name, r.departures
FROM (SELECT airline_id, src_airport, COUNT(*) AS departures FROM n_route
      WHERE airline_id IS NOT NULL GROUP BY airline_id, src_airport HAVING COUNT(*) > 3) r
JOIN n_airline a ON a.airline_id = r.airline_id
