SELECT airline_id, name, replace(alias, chr(92) || 'N', 'unknown') AS alias,
       COALESCE(iata, 'unknown') AS iata, COALESCE(icao, 'unknown') AS icao,
       COALESCE(callsign, 'unknown') AS callsign, COALESCE(country, 'unknown') AS country, active
FROM airline
