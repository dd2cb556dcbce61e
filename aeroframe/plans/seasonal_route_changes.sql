WITH days AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS before
  FROM (SELECT DISTINCT snapshot_date FROM n_snapshot)
),
present AS (
  SELECT DISTINCT snapshot_date, airline_id, src_airport, dest_airport FROM n_snapshot WHERE airline_id IS NOT NULL
)
SELECT * FROM (
  SELECT snapshot_date, airline_id, src_airport, dest_airport, 'added' AS change FROM (
    SELECT d.snapshot_date, airline_id, src_airport, dest_airport FROM present p JOIN days d USING (snapshot_date) WHERE before IS NOT NULL
    EXCEPT
    SELECT d.snapshot_date, airline_id, src_airport, dest_airport FROM present p JOIN days d ON p.snapshot_date = d.before
  )
  UNION ALL
  SELECT snapshot_date, airline_id, src_airport, dest_airport, 'dropped' FROM (
    SELECT d.snapshot_date, airline_id, src_airport, dest_airport FROM present p JOIN days d ON p.snapshot_date = d.before
    EXCEPT
    SELECT snapshot_date, airline_id, src_airport, dest_airport FROM present
  )
)
