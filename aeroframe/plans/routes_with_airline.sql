SELECT r.*, a.name AS airline_name, a.alias AS airline_alias, a.iata AS airline_iata,
       a.icao AS airline_icao, a.callsign AS airline_callsign, a.country AS airline_country, a.active AS airline_active
FROM n_route r JOIN n_airline a ON a.airline_id = r.airline_id
