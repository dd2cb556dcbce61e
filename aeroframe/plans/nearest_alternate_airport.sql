WITH usable AS (
  SELECT airport_id, latitude, longitude FROM n_airport WHERE type = 'airport' AND latitude IS NOT NULL AND longitude IS NOT NULL
),
pairs AS (
  SELECT a.airport_id, b.airport_id AS alternate_id,
         2 * 6371.0 * asin(sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
       + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))) AS distance_km
  FROM usable a JOIN usable b ON a.airport_id <> b.airport_id
)
SELECT airport_id, alternate_id, distance_km
FROM pairs QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY distance_km, alternate_id) = 1
