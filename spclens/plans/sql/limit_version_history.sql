-- Use and time span of every control-limit version named by a point or a limit row.
WITH lim AS (
    SELECT chart_id, limit_id,
           CASE WHEN isnan(centerline) THEN NULL ELSE centerline END AS c,
           CASE WHEN isnan(lo_control_lmt) THEN NULL ELSE lo_control_lmt END AS lo,
           CASE WHEN isnan(up_control_lmt) THEN NULL ELSE up_control_lmt END AS up
    FROM spc_chart_limit
), p AS (
    SELECT p.chart_id, p.limit_id, s.data_collection_time,
           NOT (coalesce(p.valid_flag = 'N', false) OR coalesce(p.standard_flag = 'N', false)) AS valid,
           CASE WHEN lim.c IS NULL THEN -99
                WHEN v BETWEEN lim.c - ((lim.c - lim.lo) / 3) AND lim.c THEN -1
                WHEN v BETWEEN lim.c AND lim.c + ((lim.up - lim.c) / 3) THEN 1
                WHEN v BETWEEN lim.c - (2 * ((lim.c - lim.lo) / 3)) AND lim.c THEN -2
                WHEN v BETWEEN lim.c AND lim.c + (2 * ((lim.up - lim.c) / 3)) THEN 2
                WHEN v BETWEEN lim.lo AND lim.c - (2 * ((lim.c - lim.lo) / 3)) THEN -3
                WHEN v BETWEEN lim.c + (2 * ((lim.up - lim.c) / 3)) AND lim.up THEN 3
                WHEN v > lim.up THEN 4
                WHEN v < lim.lo THEN -4
                ELSE 999 END AS zone
    FROM (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM spc_chart_point) p
    LEFT JOIN lim ON lim.chart_id = p.chart_id AND lim.limit_id = p.limit_id
    LEFT JOIN spc_session s ON s.spcs_id = p.spcs_id
    WHERE p.limit_id IS NOT NULL
), used AS (
    SELECT chart_id, limit_id, count(*) AS points, count(*) FILTER (WHERE valid) AS valid_points,
           count(*) FILTER (WHERE valid AND zone IN (4, -4)) AS out_of_control,
           min(data_collection_time) AS first_used, max(data_collection_time) AS last_used
    FROM p GROUP BY chart_id, limit_id
), versions AS (SELECT DISTINCT chart_id, limit_id FROM spc_chart_limit)
SELECT coalesce(u.chart_id, v.chart_id) AS chart_id, coalesce(u.limit_id, v.limit_id) AS limit_id,
       v.chart_id IS NOT NULL AS has_limit_row, coalesce(u.points, 0) AS points,
       coalesce(u.valid_points, 0) AS valid_points, coalesce(u.out_of_control, 0) AS out_of_control,
       u.first_used, u.last_used
FROM used u FULL JOIN versions v ON v.chart_id = u.chart_id AND v.limit_id = u.limit_id
