-- Chamber visit rows delivered more than once.
SELECT runkey, wafer, waf3, slot, chamber, state, start_time, end_time, load_time, count(*) AS copies
FROM chamber_visit GROUP BY ALL HAVING count(*) >= 2
