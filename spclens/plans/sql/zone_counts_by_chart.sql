-- Chart points per chart, zone and validity.
WITH z AS ({{chart_point_zones}}), v AS ({{point_validity}})
SELECT z.chart_id, z.zone, v.valid, count(*) AS points
FROM z JOIN v ON v.chart_point_seq = z.chart_point_seq
GROUP BY z.chart_id, z.zone, v.valid
