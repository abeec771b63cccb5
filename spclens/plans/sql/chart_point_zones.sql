-- Control zone of every chart point against the limit version it names.
WITH lim AS (
    SELECT chart_id, limit_id,
           CASE WHEN isnan(centerline) THEN NULL ELSE centerline END AS c,
           CASE WHEN isnan(lo_control_lmt) THEN NULL ELSE lo_control_lmt END AS lo,
           CASE WHEN isnan(up_control_lmt) THEN NULL ELSE up_control_lmt END AS up
    FROM spc_chart_limit
), p AS (
    SELECT chart_point_seq, chart_id, limit_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
    FROM spc_chart_point
)
SELECT p.chart_point_seq, p.chart_id, p.limit_id, p.v AS value, lim.c AS centerline,
       lim.lo AS lo_control_lmt, lim.up AS up_control_lmt,
       CASE WHEN lim.c IS NULL THEN -99
            WHEN p.v BETWEEN lim.c - ((lim.c - lim.lo) / 3) AND lim.c THEN -1
            WHEN p.v BETWEEN lim.c AND lim.c + ((lim.up - lim.c) / 3) THEN 1
            WHEN p.v BETWEEN lim.c - (2 * ((lim.c - lim.lo) / 3)) AND lim.c THEN -2
            WHEN p.v BETWEEN lim.c AND lim.c + (2 * ((lim.up - lim.c) / 3)) THEN 2
            WHEN p.v BETWEEN lim.lo AND lim.c - (2 * ((lim.c - lim.lo) / 3)) THEN -3
            WHEN p.v BETWEEN lim.c + (2 * ((lim.up - lim.c) / 3)) AND lim.up THEN 3
            WHEN p.v > lim.up THEN 4
            WHEN p.v < lim.lo THEN -4
            ELSE 999 END AS zone
FROM p LEFT JOIN lim ON lim.chart_id = p.chart_id AND lim.limit_id = p.limit_id
