WITH c AS (SELECT country, name AS airline_name FROM airline
           WHERE country IS NOT NULL AND country <> chr(92) || 'N' AND country <> 'unknown')
SELECT c.country, c.airline_name, a.name AS airport_name
FROM c LEFT JOIN airport a ON a.country = c.country
