SELECT airport_id, name, country FROM n_airport
