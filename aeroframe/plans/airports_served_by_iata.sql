SELECT a.* FROM n_airport a
WHERE a.iata IN (SELECT src_airport FROM n_route WHERE src_airport IS NOT NULL
                 UNION SELECT dest_airport FROM n_route WHERE dest_airport IS NOT NULL)
