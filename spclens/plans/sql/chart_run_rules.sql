-- Runs of consecutive valid points on one side of the centerline, per chart.
WITH p AS (
    SELECT p.chart_id, p.chart_point_seq, s.data_collection_time,
           CASE WHEN isnan(p.value) THEN NULL ELSE p.value END AS value,
           CASE WHEN isnan(l.centerline) THEN NULL ELSE l.centerline END AS centerline
    FROM spc_chart_point p
    LEFT JOIN spc_chart_limit l ON l.chart_id = p.chart_id AND l.limit_id = p.limit_id
    JOIN spc_session s ON s.spcs_id = p.spcs_id
    WHERE NOT (coalesce(p.valid_flag = 'N', false) OR coalesce(p.standard_flag = 'N', false))
), q AS (
    SELECT *, CAST(sign(value - centerline) AS INTEGER) AS side FROM p
    WHERE value IS NOT NULL AND centerline IS NOT NULL
), r AS (
    SELECT *,
           row_number() OVER (PARTITION BY chart_id ORDER BY data_collection_time, chart_point_seq)
         - row_number() OVER (PARTITION BY chart_id, side ORDER BY data_collection_time, chart_point_seq)
           AS island
    FROM q
)
SELECT chart_id, chart_point_seq, data_collection_time, value, centerline, side,
       count(*) OVER (PARTITION BY chart_id, side, island) AS run_length,
       side <> 0 AND count(*) OVER (PARTITION BY chart_id, side, island) >= 8 AS long_run
FROM r
