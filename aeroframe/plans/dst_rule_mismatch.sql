WITH located AS (SELECT * FROM n_airport WHERE tz_name IS NOT NULL AND dst IS NOT NULL),
per_code AS (SELECT tz_name, dst, COUNT(*) AS n FROM located GROUP BY tz_name, dst),
ranked AS (SELECT tz_name, dst, ROW_NUMBER() OVER (PARTITION BY tz_name ORDER BY n DESC, dst) AS rk FROM per_code)
SELECT a.airport_id, a.name, a.tz_name, a.dst, r.dst AS zone_dst
FROM located a JOIN ranked r ON r.tz_name = a.tz_name AND r.rk = 1
WHERE a.dst <> r.dst
