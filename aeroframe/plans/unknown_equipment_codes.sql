WITH r AS (SELECT row_number() OVER () AS rid, equipment FROM n_route WHERE equipment IS NOT NULL),
x AS (SELECT rid, unnest(string_split(equipment, ' ')) AS code FROM r),
u AS (SELECT code, COUNT(*) AS routes FROM (SELECT DISTINCT rid, code FROM x WHERE code <> '') y GROUP BY code)
SELECT code, routes FROM u WHERE code NOT IN (SELECT iata FROM n_plane WHERE iata IS NOT NULL)
