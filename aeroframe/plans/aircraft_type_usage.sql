WITH r AS (SELECT row_number() OVER () AS rid, equipment FROM n_route WHERE equipment IS NOT NULL),
x AS (SELECT rid, unnest(string_split(equipment, ' ')) AS code FROM r),
u AS (SELECT code, COUNT(*) AS routes FROM (SELECT DISTINCT rid, code FROM x WHERE code <> '') y GROUP BY code),
n AS (SELECT iata AS code, list_sort(list(DISTINCT name)) AS type_names FROM n_plane WHERE iata IS NOT NULL GROUP BY iata)
SELECT u.code, u.routes, COALESCE(n.type_names, CAST([] AS VARCHAR[])) AS type_names
FROM u LEFT JOIN n ON n.code = u.code
