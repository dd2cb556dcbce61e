n_airline AS (
  SELECT CASE WHEN regexp_matches(airline_id, '^[+-]?[0-9]+$') THEN TRY_CAST(airline_id AS BIGINT) END AS airline_id,
         NULLIF(name, chr(92) || 'N') AS name,
         NULLIF(alias, chr(92) || 'N') AS alias,
         NULLIF(iata, chr(92) || 'N') AS iata,
         NULLIF(icao, chr(92) || 'N') AS icao,
         NULLIF(callsign, chr(92) || 'N') AS callsign,
         NULLIF(country, chr(92) || 'N') AS country,
         NULLIF(active, chr(92) || 'N') AS active
  FROM airline
),
n_airport AS (
  SELECT CAST(airport_id AS BIGINT) AS airport_id,
         NULLIF(name, chr(92) || 'N') AS name,
         NULLIF(city, chr(92) || 'N') AS city,
         NULLIF(country, chr(92) || 'N') AS country,
         NULLIF(iata, chr(92) || 'N') AS iata,
         NULLIF(icao, chr(92) || 'N') AS icao,
         CAST(latitude AS DOUBLE) AS latitude,
         CAST(longitude AS DOUBLE) AS longitude,
         CAST(altitude AS INTEGER) AS altitude,
         CAST(utc_offset AS DOUBLE) AS utc_offset,
         NULLIF(dst, chr(92) || 'N') AS dst,
         NULLIF(tz_name, chr(92) || 'N') AS tz_name,
         NULLIF(type, chr(92) || 'N') AS type,
         NULLIF(source, chr(92) || 'N') AS source
  FROM airport
),
n_route AS (
  SELECT NULLIF(airline, chr(92) || 'N') AS airline,
         CASE WHEN regexp_matches(CAST(airline_id AS VARCHAR), '^[+-]?[0-9]+$') THEN TRY_CAST(airline_id AS BIGINT) END AS airline_id,
         NULLIF(src_airport, chr(92) || 'N') AS src_airport,
         CASE WHEN regexp_matches(CAST(src_airport_id AS VARCHAR), '^[+-]?[0-9]+$') THEN TRY_CAST(src_airport_id AS BIGINT) END AS src_airport_id,
         NULLIF(dest_airport, chr(92) || 'N') AS dest_airport,
         CASE WHEN regexp_matches(CAST(dest_airport_id AS VARCHAR), '^[+-]?[0-9]+$') THEN TRY_CAST(dest_airport_id AS BIGINT) END AS dest_airport_id,
         NULLIF(codeshare, chr(92) || 'N') AS codeshare,
         CASE WHEN regexp_matches(CAST(stops AS VARCHAR), '^[+-]?[0-9]+$') THEN TRY_CAST(stops AS INTEGER) END AS stops,
         NULLIF(equipment, chr(92) || 'N') AS equipment
  FROM route
),
n_snapshot AS (
  SELECT snapshot_date,
         NULLIF(airline, chr(92) || 'N') AS airline,
         CASE WHEN regexp_matches(CAST(airline_id AS VARCHAR), '^[+-]?[0-9]+$') THEN TRY_CAST(airline_id AS BIGINT) END AS airline_id,
         NULLIF(src_airport, chr(92) || 'N') AS src_airport,
         CASE WHEN regexp_matches(CAST(src_airport_id AS VARCHAR), '^[+-]?[0-9]+$') THEN TRY_CAST(src_airport_id AS BIGINT) END AS src_airport_id,
         NULLIF(dest_airport, chr(92) || 'N') AS dest_airport,
         CASE WHEN regexp_matches(CAST(dest_airport_id AS VARCHAR), '^[+-]?[0-9]+$') THEN TRY_CAST(dest_airport_id AS BIGINT) END AS dest_airport_id,
         NULLIF(codeshare, chr(92) || 'N') AS codeshare,
         CASE WHEN regexp_matches(CAST(stops AS VARCHAR), '^[+-]?[0-9]+$') THEN TRY_CAST(stops AS INTEGER) END AS stops,
         NULLIF(equipment, chr(92) || 'N') AS equipment
  FROM route_snapshots
),
n_plane AS (
  SELECT NULLIF(name, chr(92) || 'N') AS name,
         NULLIF(iata, chr(92) || 'N') AS iata,
         NULLIF(icao, chr(92) || 'N') AS icao
  FROM plane
)
