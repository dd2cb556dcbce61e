WITH e AS (
  SELECT src_airport_id AS airport_id, 1 AS dep, 0 AS arr, airline_id FROM n_route
  UNION ALL SELECT dest_airport_id, 0, 1, airline_id FROM n_route
), s AS (
  SELECT airport_id, SUM(dep) AS departures, SUM(arr) AS arrivals, COUNT(DISTINCT airline_id) AS carriers
  FROM e WHERE airport_id IS NOT NULL GROUP BY airport_id
)
SELECT a.airport_id, a.name, a.country,
       CAST(COALESCE(s.departures, 0) AS BIGINT) AS departures,
       CAST(COALESCE(s.arrivals, 0) AS BIGINT) AS arrivals,
       CAST(COALESCE(s.departures, 0) + COALESCE(s.arrivals, 0) AS BIGINT) AS movements,
       CAST(COALESCE(s.carriers, 0) AS BIGINT) AS carriers
FROM n_airport a LEFT JOIN s ON s.airport_id = a.airport_id
