SELECT country, COUNT(callsign) AS filled, COUNT(country) AS with_country,
       CASE WHEN COUNT(country) = 0 THEN NULL ELSE COUNT(callsign) * 100 / COUNT(country) END AS pct
FROM n_airline GROUP BY country
