WITH busy AS (
  SELECT airline_id, src_airport, COUNT(*) AS departures FROM n_route WHERE airline_id IS NOT NULL GROUP BY ALL
)
SELECT airline_id, n_airline.name, busy.src_airport, busy.departures
FROM busy INNER JOIN n_airline USING (airline_id) WHERE busy.departures >= 4
