SELECT DISTINCT country FROM n_airline
WHERE active = 'Y' AND country IS NOT NULL AND country IN (SELECT country FROM n_airport WHERE country IS NOT NULL)
