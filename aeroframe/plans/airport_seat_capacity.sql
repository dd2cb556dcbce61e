WITH flown AS (
  SELECT src_airport, dest_airport, equipment FROM n_route WHERE codeshare IS DISTINCT FROM 'Y'
),
types AS (
  SELECT DISTINCT f.equipment, p.name
  FROM (SELECT DISTINCT equipment FROM flown) f, n_plane p
  WHERE p.iata <> '' AND list_contains(string_split(f.equipment, ' '), p.iata)
),
capacity AS (
  SELECT equipment, avg(seats) AS seats FROM types JOIN plane_specs USING (name) GROUP BY equipment
),
weighed AS (
  SELECT src_airport, dest_airport, seats FROM flown LEFT JOIN capacity USING (equipment)
),
ends AS (
  SELECT src_airport AS code, seats AS seats_out, 0 AS seats_in, CAST(seats IS NULL AS INTEGER) AS unknown FROM weighed
  UNION ALL
  SELECT dest_airport, 0, seats, CAST(seats IS NULL AND src_airport <> dest_airport AS INTEGER) FROM weighed
)
SELECT code, coalesce(sum(seats_out), 0.0) AS seats_out, coalesce(sum(seats_in), 0.0) AS seats_in, CAST(sum(unknown) AS BIGINT) AS unknown_rows
FROM ends GROUP BY code
