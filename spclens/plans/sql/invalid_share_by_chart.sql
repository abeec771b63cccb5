-- Share of invalid points per chart.
SELECT chart_id, count(*) AS points, count(*) FILTER (WHERE CASE WHEN valid_flag = 'N' OR standard_flag = 'N' THEN 'N' ELSE 'Y' END = 'N') AS invalid_points,
       CAST(count(*) FILTER (WHERE CASE WHEN valid_flag = 'N' OR standard_flag = 'N' THEN 'N' ELSE 'Y' END = 'N') AS DOUBLE) / count(*) AS invalid_share
FROM spc_chart_point GROUP BY chart_id
