SELECT iata, COUNT(*) AS types, list_sort(list(name)) AS names
FROM n_plane WHERE iata IS NOT NULL GROUP BY iata HAVING COUNT(*) >= 2
