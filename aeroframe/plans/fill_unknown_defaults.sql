SELECT COALESCE(airport_id, -1) AS airport_id,
       CASE WHEN name IS NULL OR name = chr(92) || 'N' THEN '(unknown)' ELSE name END AS name,
       CASE WHEN city IS NULL OR city = chr(92) || 'N' THEN '(unknown)' ELSE city END AS city,
       CASE WHEN country IS NULL OR country = chr(92) || 'N' THEN '(unknown)' ELSE country END AS country,
       CASE WHEN iata IS NULL OR iata = chr(92) || 'N' THEN '(unknown)' ELSE iata END AS iata,
       CASE WHEN icao IS NULL OR icao = chr(92) || 'N' THEN '(unknown)' ELSE icao END AS icao,
       latitude, longitude,
       CAST(COALESCE(altitude, -1) AS INTEGER) AS altitude,
       utc_offset,
       CASE WHEN dst IS NULL OR dst = chr(92) || 'N' THEN '(unknown)' ELSE dst END AS dst,
       CASE WHEN tz_name IS NULL OR tz_name = chr(92) || 'N' THEN '(unknown)' ELSE tz_name END AS tz_name,
       CASE WHEN type IS NULL OR type = chr(92) || 'N' THEN '(unknown)' ELSE type END AS type,
       CASE WHEN source IS NULL OR source = chr(92) || 'N' THEN '(unknown)' ELSE source END AS source
FROM airport
