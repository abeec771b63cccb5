-- Visits, wafers and runs per chamber and start day; repeated rows once.
SELECT chamber, CAST(start_time AS DATE) AS day, count(*) AS visits, count(DISTINCT wafer) AS wafers,
       count(DISTINCT runkey) AS runs
FROM (SELECT DISTINCT * FROM chamber_visit)
GROUP BY chamber, CAST(start_time AS DATE)
