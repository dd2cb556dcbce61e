SELECT airline_id, name,
       CASE WHEN suffix(alias, 'N') THEN replace(alias, 'N', 'null') ELSE alias END AS alias,
       iata, icao, callsign, country, active
FROM airline
