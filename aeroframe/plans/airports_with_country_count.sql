SELECT airport_id, name, country, COUNT(*) OVER (PARTITION BY country) AS airports_in_country FROM n_airport
