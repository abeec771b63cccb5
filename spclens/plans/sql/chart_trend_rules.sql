-- Steady trends of six, and points far out on one side, in each chart's time order.
WITH z AS ({{chart_point_zones}}), v AS ({{point_validity}}),
p AS (SELECT z.chart_point_seq, z.chart_id, s.data_collection_time, z.value, z.zone
      FROM z JOIN v ON v.chart_point_seq = z.chart_point_seq
      JOIN spc_chart_point c ON c.chart_point_seq = z.chart_point_seq
      JOIN spc_session s ON s.spcs_id = c.spcs_id
      WHERE v.valid = 'Y' AND z.value IS NOT NULL AND NOT isnan(z.value)),
w AS (SELECT *, row_number() OVER o AS position,
             coalesce(value > lag(value) OVER o, false) AS up,
             coalesce(value < lag(value) OVER o, false) AS down
      FROM p WINDOW o AS (PARTITION BY chart_id ORDER BY data_collection_time, chart_point_seq))
SELECT chart_point_seq, chart_id, data_collection_time, position, value, zone,
       count(*) FILTER (up) OVER six = 5 AS rising,
       count(*) FILTER (down) OVER six = 5 AS falling,
       zone IN (3, 4) AND count(*) FILTER (zone IN (3, 4)) OVER three >= 2 AS far_above,
       zone IN (-3, -4) AND count(*) FILTER (zone IN (-3, -4)) OVER three >= 2 AS far_below
FROM w
WINDOW six AS (PARTITION BY chart_id ORDER BY position ROWS 4 PRECEDING),
       three AS (PARTITION BY chart_id ORDER BY position ROWS 2 PRECEDING)
