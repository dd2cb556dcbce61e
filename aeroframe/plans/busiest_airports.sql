WITH m AS (
  SELECT code, COUNT(*) AS movements
  FROM (SELECT src_airport AS code FROM n_route UNION ALL SELECT dest_airport FROM n_route) e
  GROUP BY code
), w AS (SELECT * FROM m WHERE movements = (SELECT MAX(movements) FROM m))
SELECT a.*, w.movements FROM w JOIN n_airport a ON a.iata = w.code
