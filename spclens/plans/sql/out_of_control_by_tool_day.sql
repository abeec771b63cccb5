-- Out-of-control points per measured tool and collection day.
WITH o AS ({{out_of_control_points}})
SELECT entity, CAST(data_collection_time AS DATE) AS day, count(DISTINCT chart_point_seq) AS points,
       count(*) AS rows, count(DISTINCT chart_point_seq) FILTER (WHERE zone = 4) AS above,
       count(DISTINCT chart_point_seq) FILTER (WHERE zone = -4) AS below
FROM o GROUP BY entity, CAST(data_collection_time AS DATE)
