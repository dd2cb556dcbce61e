WITH pairs AS (
  SELECT airline_id, src_airport, dest_airport, COUNT(*) AS n FROM n_route WHERE airline_id IS NOT NULL
  GROUP BY airline_id, src_airport, dest_airport
), per_code AS (
  SELECT airline_id, code, SUM(n) AS movements
  FROM (SELECT airline_id, src_airport AS code, n FROM pairs UNION ALL SELECT airline_id, dest_airport, n FROM pairs) e
  WHERE code IS NOT NULL GROUP BY airline_id, code
), hubs AS (
  SELECT airline_id, code AS hub, movements AS hub_movements
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY airline_id ORDER BY movements DESC, code) AS rk FROM per_code) r
  WHERE rk = 1
)
SELECT h.airline_id, h.hub, CAST(h.hub_movements AS BIGINT) AS hub_movements,
       CAST(SUM(p.n) AS BIGINT) AS routes,
       CAST(SUM(CASE WHEN p.src_airport = h.hub OR p.dest_airport = h.hub THEN p.n ELSE 0 END) AS BIGINT) AS hub_routes,
       CAST(SUM(CASE WHEN p.src_airport = h.hub OR p.dest_airport = h.hub THEN p.n ELSE 0 END) AS BIGINT) / CAST(SUM(p.n) AS BIGINT) AS hub_share
FROM hubs h JOIN pairs p ON p.airline_id = h.airline_id
GROUP BY h.airline_id, h.hub, h.hub_movements
