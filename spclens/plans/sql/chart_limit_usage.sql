-- Limit versions used per chart and points without a limit row.
WITH latest AS (SELECT chart_id, max(limit_id) AS latest_limit_id FROM spc_chart_limit GROUP BY chart_id),
p AS (
    SELECT p.chart_id, p.limit_id, l.latest_limit_id,
           EXISTS (SELECT 1 FROM spc_chart_limit x WHERE x.chart_id = p.chart_id AND x.limit_id = p.limit_id) AS has_row
    FROM spc_chart_point p LEFT JOIN latest l ON l.chart_id = p.chart_id
),
agg AS (
    SELECT chart_id, count(*) AS points,
           count(*) FILTER (WHERE limit_id = latest_limit_id) AS on_latest,
           count(*) FILTER (WHERE has_row AND limit_id < latest_limit_id) AS on_older,
           count(*) FILTER (WHERE NOT has_row) AS no_limit,
           count(DISTINCT limit_id) AS versions_used
    FROM p GROUP BY chart_id
)
SELECT coalesce(a.chart_id, l.chart_id) AS chart_id, l.latest_limit_id,
       coalesce(a.points, 0) AS points, coalesce(a.on_latest, 0) AS on_latest,
       coalesce(a.on_older, 0) AS on_older, coalesce(a.no_limit, 0) AS no_limit,
       coalesce(a.versions_used, 0) AS versions_used
FROM agg a FULL JOIN latest l ON l.chart_id = a.chart_id
