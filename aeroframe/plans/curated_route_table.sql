SELECT r.*, c.name AS airline_name, s.name AS src_name, s.country AS src_country, d.name AS dest_name, d.country AS dest_country
FROM (SELECT DISTINCT * FROM n_route) r
JOIN n_airline c ON c.airline_id = r.airline_id
JOIN n_airport s ON s.airport_id = r.src_airport_id
JOIN n_airport d ON d.airport_id = r.dest_airport_id
