-- Route table from on-time visits only: in-scope chamber visits folded to one row per run key, with the
-- first visit's state, the last chamber of each single stage and the first
-- three bake and four chill chambers.
WITH v AS ({{_visits_in_scope_on_time}}), o AS (
    SELECT *,
           row_number() OVER (PARTITION BY entity, intro_date, opn, lot, slot, waf3, rcp
                              ORDER BY start_time NULLS FIRST, end_time NULLS FIRST,
                                       chamber NULLS FIRST, state NULLS FIRST) AS pos,
           row_number() OVER (PARTITION BY entity, intro_date, opn, lot, slot, waf3, rcp, stage
                              ORDER BY start_time NULLS FIRST, end_time NULLS FIRST,
                                       chamber NULLS FIRST, state NULLS FIRST) AS spos
    FROM v
    WHERE entity IS NOT NULL AND intro_date IS NOT NULL AND lot IS NOT NULL
      AND slot IS NOT NULL AND waf3 IS NOT NULL AND rcp IS NOT NULL
)
SELECT lot, waf3, entity, slot,
       max(state) FILTER (WHERE pos = 1) AS state,
       opn, rcp, intro_date,
       arg_max(chamber, pos) FILTER (WHERE stage = 'adh') AS adh,
       arg_max(chamber, pos) FILTER (WHERE stage = 'cot') AS cot,
       arg_max(chamber, pos) FILTER (WHERE stage = 'itc') AS itc,
       arg_max(chamber, pos) FILTER (WHERE stage = 'bct') AS bct,
       arg_max(chamber, pos) FILTER (WHERE stage = 'pct') AS pct,
       arg_max(chamber, pos) FILTER (WHERE stage = 'dev') AS dev,
       max(chamber) FILTER (WHERE stage = 'bake' AND spos = 1) AS bake1,
       max(chamber) FILTER (WHERE stage = 'bake' AND spos = 2) AS bake2,
       max(chamber) FILTER (WHERE stage = 'bake' AND spos = 3) AS bake3,
       max(chamber) FILTER (WHERE stage = 'chill' AND spos = 1) AS chill1,
       max(chamber) FILTER (WHERE stage = 'chill' AND spos = 2) AS chill2,
       max(chamber) FILTER (WHERE stage = 'chill' AND spos = 3) AS chill3,
       max(chamber) FILTER (WHERE stage = 'chill' AND spos = 4) AS chill4
FROM o
GROUP BY entity, intro_date, opn, lot, slot, waf3, rcp
