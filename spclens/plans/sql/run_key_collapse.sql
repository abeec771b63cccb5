-- One row per run key: first visit's state and number of visits.
WITH v AS ({{visits_in_scope}}),
k AS (SELECT * FROM v WHERE entity IS NOT NULL AND intro_date IS NOT NULL AND lot IS NOT NULL AND slot IS NOT NULL AND waf3 IS NOT NULL AND rcp IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY entity, intro_date, opn, lot, slot, waf3, rcp ORDER BY start_time NULLS FIRST, end_time NULLS FIRST, chamber NULLS FIRST, state NULLS FIRST) AS pos FROM k)
SELECT entity, intro_date, opn, lot, slot, waf3, rcp, max(state) FILTER (WHERE pos = 1) AS state, count(*) AS visit_count
FROM o GROUP BY entity, intro_date, opn, lot, slot, waf3, rcp
