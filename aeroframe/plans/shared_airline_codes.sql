SELECT iata, COUNT(*) AS carriers, COUNT(*) FILTER (WHERE active = 'Y') AS active_carriers
FROM n_airline WHERE iata IS NOT NULL AND iata NOT IN ('', '-', 'null')
GROUP BY iata HAVING COUNT(*) >= 2
