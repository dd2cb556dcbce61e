SELECT s.country AS src_country, d.country AS dest_country, COUNT(*) AS routes, COUNT(DISTINCT r.airline_id) AS carriers
FROM n_route r
JOIN n_airport s ON s.airport_id = r.src_airport_id
JOIN n_airport d ON d.airport_id = r.dest_airport_id
WHERE s.country IS NOT NULL AND d.country IS NOT NULL
GROUP BY s.country, d.country
