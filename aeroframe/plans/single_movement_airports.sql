WITH m AS (
  SELECT code, COUNT(*) AS movements
  FROM (SELECT src_airport AS code FROM n_route UNION ALL SELECT dest_airport FROM n_route) e
  GROUP BY code
)
SELECT a.* FROM m JOIN n_airport a ON a.iata = m.code WHERE m.movements = 1
