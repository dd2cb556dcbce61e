SELECT * FROM n_route WHERE stops = 0
