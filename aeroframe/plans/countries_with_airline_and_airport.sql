SELECT country FROM n_airline INTERSECT SELECT country FROM n_airport
