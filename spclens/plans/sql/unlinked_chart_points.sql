-- Chart points with no link reaching an existing reading.
WITH k AS (
    SELECT k.spcs_id, k.measurement_set_name, k.chart_id, k.chart_point_seq, count(*) AS links,
           count(r.measurement_id) AS hits
    FROM spc_point_measurement k
    LEFT JOIN spc_measurement r ON r.spcs_id = k.spcs_id AND r.measurement_set_name = k.measurement_set_name
     AND r.measurement_id = k.measurement_id
    GROUP BY ALL
)
SELECT p.chart_point_seq, p.spcs_id, p.chart_id, coalesce(k.links, 0) AS link_rows,
       CASE WHEN coalesce(k.links, 0) = 0 THEN 'no_link' ELSE 'missing_reading' END AS reason
FROM spc_chart_point p
LEFT JOIN k ON k.spcs_id = p.spcs_id AND k.measurement_set_name = p.measurement_set_name
 AND k.chart_id = p.chart_id AND k.chart_point_seq = p.chart_point_seq
WHERE coalesce(k.hits, 0) = 0
