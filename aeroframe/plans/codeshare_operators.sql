WITH pairs AS (
  SELECT DISTINCT airline_id, src_airport, dest_airport, codeshare IS NOT DISTINCT FROM 'Y' AS sold FROM n_route WHERE airline_id IS NOT NULL
)
SELECT s.airline_id, s.src_airport, s.dest_airport,
       coalesce(bool_or(o.airline_id = s.airline_id), false) AS own_flights,
       count(o.airline_id) FILTER (WHERE o.airline_id <> s.airline_id) AS operators,
       CASE WHEN count(o.airline_id) FILTER (WHERE o.airline_id <> s.airline_id) = 1
            THEN max(o.airline_id) FILTER (WHERE o.airline_id <> s.airline_id) END AS operator_id
FROM pairs s
LEFT JOIN pairs o ON NOT o.sold AND o.src_airport IS NOT DISTINCT FROM s.src_airport AND o.dest_airport IS NOT DISTINCT FROM s.dest_airport
WHERE s.sold
GROUP BY s.airline_id, s.src_airport, s.dest_airport
