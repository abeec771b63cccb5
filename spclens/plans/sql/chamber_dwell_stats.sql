-- Dwell-time summary per chamber over distinct complete visits.
WITH d AS (SELECT DISTINCT * FROM chamber_visit
           WHERE chamber IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL),
x AS (SELECT chamber, date_diff('microsecond', start_time, end_time) / 1000000.0 AS dwell FROM d)
SELECT chamber, count(*) AS visits, avg(dwell) AS mean_dwell, min(dwell) AS min_dwell, max(dwell) AS max_dwell
FROM x GROUP BY chamber
