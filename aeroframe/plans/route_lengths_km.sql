SELECT r.airline, r.airline_id, r.src_airport_id, r.dest_airport_id,
       2 * 6371.0 * asin(sqrt(pow(sin((radians(d.latitude) - radians(s.latitude)) / 2), 2)
         + cos(radians(s.latitude)) * cos(radians(d.latitude)) * pow(sin((radians(d.longitude) - radians(s.longitude)) / 2), 2))) AS distance_km
FROM n_route r
JOIN n_airport s ON s.airport_id = r.src_airport_id
JOIN n_airport d ON d.airport_id = r.dest_airport_id
WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL
