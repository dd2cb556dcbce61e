SELECT MIN(airline_id) AS airline_id, name, country FROM n_airline GROUP BY name, country
