-- Chart points whose limit version has no limit row.
SELECT p.chart_point_seq, p.chart_id, p.limit_id, p.test_name,
       CASE WHEN p.limit_id IS NULL THEN 'null_limit_id' ELSE 'no_limit_row' END AS reason
FROM spc_chart_point p
WHERE NOT EXISTS (SELECT 1 FROM spc_chart_limit l WHERE l.chart_id = p.chart_id AND l.limit_id = p.limit_id)
