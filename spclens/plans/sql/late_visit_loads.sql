-- Visits loaded per day and how many arrived more than a day late.
SELECT CAST(load_time AS DATE) AS load_date, count(*) AS visits,
       count(*) FILTER (WHERE load_time > coalesce(end_time, start_time) + INTERVAL 24 HOUR) AS late_visits
FROM chamber_visit GROUP BY CAST(load_time AS DATE)
