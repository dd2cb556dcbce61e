SELECT CAST(ROW_NUMBER() OVER (ORDER BY movements, code) AS INTEGER) AS position, code, movements
FROM (SELECT code, COUNT(*) AS movements
      FROM (SELECT src_airport AS code FROM n_route UNION ALL SELECT dest_airport FROM n_route) e
      GROUP BY code) m
ORDER BY movements, code
LIMIT 20
