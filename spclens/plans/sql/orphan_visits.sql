-- Visits whose run key has no run.
SELECT runkey, count(*) AS visit_rows, min(start_time) AS first_start, max(start_time) AS last_start
FROM chamber_visit v WHERE NOT EXISTS (SELECT 1 FROM lot_run r WHERE r.runkey = v.runkey)
GROUP BY runkey
