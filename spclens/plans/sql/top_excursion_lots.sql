-- The twenty lots with most distinct out-of-control valid points.
WITH mt AS ({{measurement_table}}),
agg AS (SELECT lot, count(DISTINCT chart_point_seq) AS points, count(DISTINCT entity) AS tools
        FROM mt WHERE valid = 'Y' AND zone IN (4, -4) AND lot IS NOT NULL GROUP BY lot)
SELECT CAST(row_number() OVER (ORDER BY points DESC, lot) AS INTEGER) AS rank, lot, points, tools
FROM agg ORDER BY points DESC, lot LIMIT 20
