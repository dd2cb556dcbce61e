SELECT r.*,
       CASE WHEN s.airport_id IS NULL AND d.airport_id IS NULL THEN 'both'
            WHEN s.airport_id IS NULL THEN 'src' ELSE 'dest' END AS unresolved
FROM n_route r
LEFT JOIN n_airport s ON s.airport_id = r.src_airport_id
LEFT JOIN n_airport d ON d.airport_id = r.dest_airport_id
WHERE s.airport_id IS NULL OR d.airport_id IS NULL
