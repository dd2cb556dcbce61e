SELECT airline_id,
       regexp_replace(icao, 'N/A', 'unknown', 'g') AS icao_na,
       regexp_replace(iata, '-', 'unknown', 'g') AS iata_dash,
       regexp_replace(iata, 'null', 'unknown', 'g') AS iata_null
FROM airline
