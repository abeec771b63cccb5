-- Each wafer's runs in order with the previous run's tool and chambers.
WITH rt AS ({{route_table}})
SELECT entity, intro_date, opn, lot, slot, waf3, rcp,
       CAST(row_number() OVER w AS INTEGER) AS run_seq,
       lag(intro_date) OVER w AS prev_intro_date, lag(entity) OVER w AS prev_entity,
       lag(cot) OVER w AS prev_cot, lag(adh) OVER w AS prev_adh
FROM rt
WINDOW w AS (PARTITION BY lot, waf3 ORDER BY intro_date NULLS FIRST, entity NULLS FIRST, opn NULLS FIRST,
             slot NULLS FIRST, rcp NULLS FIRST)
