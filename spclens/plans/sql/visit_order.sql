-- Position of each visit within its run key.
WITH v AS ({{visits_in_scope}}),
k AS (SELECT * FROM v WHERE entity IS NOT NULL AND intro_date IS NOT NULL AND lot IS NOT NULL AND slot IS NOT NULL AND waf3 IS NOT NULL AND rcp IS NOT NULL)
SELECT entity, intro_date, opn, lot, slot, waf3, rcp, chamber, state, start_time, end_time,
       CAST(row_number() OVER (PARTITION BY entity, intro_date, opn, lot, slot, waf3, rcp ORDER BY start_time NULLS FIRST, end_time NULLS FIRST, chamber NULLS FIRST, state NULLS FIRST) AS INTEGER) AS visit_pos
FROM k
