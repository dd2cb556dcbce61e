SELECT CASE WHEN airline_id IN (chr(92) || 'N', 'null', '-') THEN 'unknown' ELSE airline_id END AS airline_id, CASE WHEN name IN (chr(92) || 'N', 'null', '-') THEN 'unknown' ELSE name END AS name, CASE WHEN alias IN (chr(92) || 'N', 'null', '-') THEN 'unknown' ELSE alias END AS alias, CASE WHEN iata IN (chr(92) || 'N', 'null', '-') THEN 'unknown' ELSE iata END AS iata, CASE WHEN icao IN (chr(92) || 'N', 'null', '-') THEN 'unknown' ELSE icao END AS icao, CASE WHEN callsign IN (chr(92) || 'N', 'null', '-') THEN 'unknown' ELSE callsign END AS callsign, CASE WHEN country IN (chr(92) || 'N', 'null', '-') THEN 'unknown' ELSE country END AS country, CASE WHEN active IN (chr(92) || 'N', 'null', '-') THEN 'unknown' ELSE active END AS active FROM airline
