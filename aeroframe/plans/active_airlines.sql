SELECT * FROM n_airline WHERE active = 'Y'
