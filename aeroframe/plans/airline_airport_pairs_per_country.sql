WITH c AS (SELECT country, COUNT(*) AS carriers FROM airline
           WHERE country IS NOT NULL AND country <> chr(92) || 'N' AND country <> 'unknown' GROUP BY country),
a AS (SELECT country, COUNT(*) AS airports FROM airport WHERE country IS NOT NULL GROUP BY country)
SELECT c.country, CAST(c.carriers * greatest(COALESCE(a.airports, 0), 1) AS BIGINT) AS pairs
FROM c LEFT JOIN a ON a.country = c.country
