SELECT DISTINCT name, country FROM n_airport
