SELECT airline_id, name,
       CASE WHEN alias = chr(92) || 'N' OR alias = 'null' THEN 'unknown' ELSE alias END AS alias,
       CASE WHEN iata = '-' OR iata IS NULL THEN 'unknown' ELSE iata END AS iata,
       CASE WHEN icao = chr(92) || 'N' OR icao IS NULL THEN 'unknown' ELSE icao END AS icao,
       CASE WHEN callsign = chr(92) || 'N' OR callsign IS NULL THEN 'unknown' ELSE callsign END AS callsign,
       CASE WHEN country = chr(92) || 'N' OR country IS NULL THEN 'unknown' ELSE country END AS country,
       active
FROM airline
