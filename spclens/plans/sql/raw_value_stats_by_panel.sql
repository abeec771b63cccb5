-- Count, mean, sample deviation and range of valid raw values per panel.
WITH mt AS ({{measurement_table}}),
rows AS (SELECT * FROM mt WHERE valid = 'Y' AND chart_test_name IS NOT NULL AND spc_chart_subset IS NOT NULL)
SELECT chart_test_name, spc_chart_subset, count(*) AS rows, count(raw_value) AS n,
       avg(raw_value) AS mean, stddev_samp(raw_value) AS stddev, min(raw_value) AS min_value,
       max(raw_value) AS max_value
FROM rows GROUP BY chart_test_name, spc_chart_subset
