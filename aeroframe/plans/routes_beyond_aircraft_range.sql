WITH reach AS (
  SELECT r.equipment, max(s.range_km) AS max_range_km
  FROM (SELECT DISTINCT equipment FROM n_route) r, n_plane p JOIN plane_specs s USING (name)
  WHERE p.iata <> '' AND list_contains(string_split(r.equipment, ' '), p.iata)
  GROUP BY r.equipment
),
located AS (
  SELECT r.airline_id, r.src_airport_id, r.dest_airport_id, r.equipment,
         2 * 6371.0 * asin(sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
       + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))) AS distance_km
  FROM n_route r JOIN n_airport a ON a.airport_id = r.src_airport_id JOIN n_airport b ON b.airport_id = r.dest_airport_id
  WHERE r.stops = 0
)
SELECT l.*, max_range_km FROM located l JOIN reach USING (equipment) WHERE distance_km > max_range_km
