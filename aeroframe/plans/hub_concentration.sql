WITH m AS (
  SELECT code, COUNT(*) AS movements
  FROM (SELECT src_airport AS code FROM n_route UNION ALL SELECT dest_airport FROM n_route) e
  GROUP BY code
), top AS (SELECT code, ROW_NUMBER() OVER (ORDER BY movements DESC, code) AS pos FROM m),
ks AS (SELECT unnest([1, 5, 24]) AS k),
total AS (SELECT COUNT(*) AS n FROM n_route)
SELECT CAST(ks.k AS INTEGER) AS k,
       (SELECT COUNT(*) FROM n_route r
        WHERE r.src_airport IN (SELECT code FROM top WHERE pos <= ks.k)
           OR r.dest_airport IN (SELECT code FROM top WHERE pos <= ks.k)) AS routes_touching,
       (SELECT COUNT(*) FROM n_route r
        WHERE r.src_airport IN (SELECT code FROM top WHERE pos <= ks.k)
           OR r.dest_airport IN (SELECT code FROM top WHERE pos <= ks.k)) / (SELECT n FROM total) AS share
FROM ks
