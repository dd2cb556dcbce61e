SELECT airline_id, name, country, row_no FROM (
  SELECT airline_id, name, country,
         CAST(ROW_NUMBER() OVER (PARTITION BY name, country ORDER BY airline_id) AS INTEGER) AS row_no
  FROM n_airline) t
WHERE row_no > 3
