WITH per_row AS (
  SELECT airline, airline_id, src_airport, src_airport_id, dest_airport, dest_airport_id, codeshare, stops, equipment, COUNT(*) AS n
  FROM n_route
  GROUP BY airline, airline_id, src_airport, src_airport_id, dest_airport, dest_airport_id, codeshare, stops, equipment
), per_pair AS (
  SELECT airline_id, src_airport, dest_airport, SUM(n) AS rows, COUNT(*) AS variants
  FROM per_row GROUP BY airline_id, src_airport, dest_airport
)
SELECT airline_id, CAST(SUM(rows) AS BIGINT) AS routes, CAST(SUM(rows) - SUM(variants) AS BIGINT) AS exact_repeats,
       COUNT(*) FILTER (WHERE variants > 1) AS pairs_with_variants
FROM per_pair GROUP BY airline_id
