SELECT 'src' AS side, MAX(src_airport) AS code FROM n_route
UNION ALL
SELECT 'dest' AS side, MAX(dest_airport) AS code FROM n_route
