-- Resist name of each distinct chart category.
SELECT spc_chart_category, nullif(regexp_extract(spc_chart_category, 'RESIST=([^;]+)', 1), '') AS resist
FROM (SELECT DISTINCT spc_chart_category FROM spc_chart_point)
