SELECT s.country,
       COUNT(DISTINCT CASE WHEN d.country <> s.country THEN d.country END) AS countries_reached,
       COUNT(*) AS routes,
       COUNT(*) FILTER (WHERE d.country <> s.country) AS international_routes
FROM n_route r
JOIN n_airport s ON s.airport_id = r.src_airport_id
JOIN n_airport d ON d.airport_id = r.dest_airport_id
WHERE s.country IS NOT NULL AND d.country IS NOT NULL
GROUP BY s.country
