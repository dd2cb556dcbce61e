WITH capacity AS (
  SELECT r.equipment, avg(s.seats) AS seats
  FROM (SELECT DISTINCT equipment FROM n_snapshot) r, n_plane p JOIN plane_specs s USING (name)
  WHERE p.iata <> '' AND list_contains(string_split(r.equipment, ' '), p.iata)
  GROUP BY r.equipment
),
weighed AS (
  SELECT r.snapshot_date, r.airline_id,
         c.seats * 2 * 6371.0 * asin(sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
       + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))) AS seat_km
  FROM n_snapshot r LEFT JOIN capacity c USING (equipment)
  LEFT JOIN n_airport a ON a.airport_id = r.src_airport_id LEFT JOIN n_airport b ON b.airport_id = r.dest_airport_id
  WHERE r.airline_id IS NOT NULL AND r.codeshare IS DISTINCT FROM 'Y'
),
totals AS (
  SELECT snapshot_date, airline_id, count(*) AS routes, coalesce(sum(seat_km), 0.0) AS seat_km, count(*) - count(seat_km) AS unknown_rows
  FROM weighed GROUP BY snapshot_date, airline_id
)
SELECT t.*, b.seat_km AS year_before
FROM totals t LEFT JOIN totals b
  ON b.airline_id = t.airline_id AND year(b.snapshot_date) = year(t.snapshot_date) - 1
 AND month(b.snapshot_date) = month(t.snapshot_date) AND day(b.snapshot_date) = day(t.snapshot_date)
