WITH days AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n FROM (SELECT DISTINCT snapshot_date FROM n_snapshot)
),
present AS (
  SELECT DISTINCT airline_id, src_airport, dest_airport, n FROM n_snapshot JOIN days USING (snapshot_date) WHERE airline_id IS NOT NULL
),
edges AS (
  SELECT p.*, prior.n IS NULL AS opens, later.n IS NULL AS closes
  FROM present p
  LEFT JOIN present prior ON (prior.airline_id, prior.src_airport, prior.dest_airport, prior.n) = (p.airline_id, p.src_airport, p.dest_airport, p.n - 1)
  LEFT JOIN present later ON (later.airline_id, later.src_airport, later.dest_airport, later.n) = (p.airline_id, p.src_airport, p.dest_airport, p.n + 1)
),
opened AS (
  SELECT *, row_number() OVER (PARTITION BY airline_id, src_airport, dest_airport ORDER BY n) AS k FROM edges WHERE opens
),
closed AS (
  SELECT *, row_number() OVER (PARTITION BY airline_id, src_airport, dest_airport ORDER BY n) AS k FROM edges WHERE closes
)
SELECT o.airline_id, o.src_airport, o.dest_airport, d.snapshot_date AS valid_from, after.snapshot_date AS valid_to, c.n - o.n + 1 AS snapshots
FROM opened o
JOIN closed c ON (c.airline_id, c.src_airport, c.dest_airport, c.k) = (o.airline_id, o.src_airport, o.dest_airport, o.k)
JOIN days d ON d.n = o.n
LEFT JOIN days after ON after.n = c.n + 1
