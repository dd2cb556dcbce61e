SELECT src_airport AS code, COUNT(*) AS n FROM route GROUP BY src_airport
UNION ALL
SELECT dest_airport AS code, COUNT(*) AS n FROM route GROUP BY dest_airport
