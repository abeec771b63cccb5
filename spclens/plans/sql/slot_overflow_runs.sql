-- Run keys with more bake or chill visits than numbered slots.
WITH v AS ({{visits_in_scope}}),
k AS (SELECT * FROM v WHERE entity IS NOT NULL AND intro_date IS NOT NULL AND lot IS NOT NULL AND slot IS NOT NULL AND waf3 IS NOT NULL AND rcp IS NOT NULL),
c AS (SELECT entity, intro_date, opn, lot, slot, waf3, rcp, count(*) FILTER (WHERE stage = 'bake') AS bake_visits,
             count(*) FILTER (WHERE stage = 'chill') AS chill_visits
      FROM k GROUP BY entity, intro_date, opn, lot, slot, waf3, rcp)
SELECT *, greatest(bake_visits - 3, 0) AS bake_overflow, greatest(chill_visits - 4, 0) AS chill_overflow
FROM c WHERE bake_visits > 3 OR chill_visits > 4
