WITH records AS (
  SELECT *, trim(name) <> '' AND trim(country) <> '' AS named FROM n_airline
),
keyed AS (
  SELECT *, CASE WHEN named THEN lower(trim(name)) END AS k1, CASE WHEN named THEN lower(trim(country)) END AS k2,
         CASE WHEN named THEN NULL ELSE airline_id END AS k3
  FROM records
),
masters AS (
  SELECT *, min(airline_id) OVER (PARTITION BY k1, k2, k3) AS master_id FROM keyed
),
flown AS (
  SELECT master_id, count(*) AS routes FROM n_route JOIN (SELECT DISTINCT airline_id, master_id FROM masters) USING (airline_id) GROUP BY master_id
)
SELECT m.master_id AS airline_id,
       min(trim(name)) FILTER (WHERE airline_id = m.master_id) AS name,
       min(trim(country)) FILTER (WHERE airline_id = m.master_id) AS country,
       arg_min(alias, airline_id) FILTER (WHERE alias NOT IN ('', '-', 'N/A', 'null')) AS alias,
       arg_min(iata, airline_id) FILTER (WHERE iata NOT IN ('', '-', 'N/A', 'null')) AS iata,
       arg_min(icao, airline_id) FILTER (WHERE icao NOT IN ('', '-', 'N/A', 'null')) AS icao,
       arg_min(callsign, airline_id) FILTER (WHERE callsign NOT IN ('', '-', 'N/A', 'null')) AS callsign,
       arg_min(active, airline_id) FILTER (WHERE active NOT IN ('', '-', 'N/A', 'null')) AS active,
       count(*) AS records,
       coalesce(any_value(f.routes), 0) AS routes
FROM masters m LEFT JOIN flown f ON f.master_id = m.master_id
GROUP BY m.master_id
