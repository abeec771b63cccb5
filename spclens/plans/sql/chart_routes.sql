-- Per configured and measured chart, its routes in display order with hidden columns blanked.
WITH rt AS ({{route_table}}), mt AS ({{measurement_table}})
SELECT c.chart_test_name,
       CAST(row_number() OVER (PARTITION BY c.chart_test_name ORDER BY rt.intro_date DESC, rt.slot DESC,
            rt.entity NULLS FIRST, rt.opn NULLS FIRST, rt.lot NULLS FIRST, rt.waf3 NULLS FIRST,
            rt.rcp NULLS FIRST) AS INTEGER) AS row_pos,
       CASE WHEN list_contains(c.hidden_columns, 'lot') THEN NULL ELSE rt.lot END AS lot,
       CASE WHEN list_contains(c.hidden_columns, 'waf3') THEN NULL ELSE rt.waf3 END AS waf3,
       CASE WHEN list_contains(c.hidden_columns, 'entity') THEN NULL ELSE rt.entity END AS entity,
       CASE WHEN list_contains(c.hidden_columns, 'slot') THEN NULL ELSE rt.slot END AS slot,
       CASE WHEN list_contains(c.hidden_columns, 'state') THEN NULL ELSE rt.state END AS state,
       CASE WHEN list_contains(c.hidden_columns, 'opn') THEN NULL ELSE rt.opn END AS opn,
       CASE WHEN list_contains(c.hidden_columns, 'rcp') THEN NULL ELSE rt.rcp END AS rcp,
       CASE WHEN list_contains(c.hidden_columns, 'intro_date') THEN NULL ELSE rt.intro_date END AS intro_date,
       CASE WHEN list_contains(c.hidden_columns, 'adh') THEN NULL ELSE rt.adh END AS adh,
       CASE WHEN list_contains(c.hidden_columns, 'cot') THEN NULL ELSE rt.cot END AS cot,
       CASE WHEN list_contains(c.hidden_columns, 'itc') THEN NULL ELSE rt.itc END AS itc,
       CASE WHEN list_contains(c.hidden_columns, 'bct') THEN NULL ELSE rt.bct END AS bct,
       CASE WHEN list_contains(c.hidden_columns, 'pct') THEN NULL ELSE rt.pct END AS pct,
       CASE WHEN list_contains(c.hidden_columns, 'dev') THEN NULL ELSE rt.dev END AS dev,
       CASE WHEN list_contains(c.hidden_columns, 'bake1') THEN NULL ELSE rt.bake1 END AS bake1,
       CASE WHEN list_contains(c.hidden_columns, 'bake2') THEN NULL ELSE rt.bake2 END AS bake2,
       CASE WHEN list_contains(c.hidden_columns, 'bake3') THEN NULL ELSE rt.bake3 END AS bake3,
       CASE WHEN list_contains(c.hidden_columns, 'chill1') THEN NULL ELSE rt.chill1 END AS chill1,
       CASE WHEN list_contains(c.hidden_columns, 'chill2') THEN NULL ELSE rt.chill2 END AS chill2,
       CASE WHEN list_contains(c.hidden_columns, 'chill3') THEN NULL ELSE rt.chill3 END AS chill3,
       CASE WHEN list_contains(c.hidden_columns, 'chill4') THEN NULL ELSE rt.chill4 END AS chill4
FROM chart_config c JOIN rt ON list_contains(c.recipes, rt.rcp)
WHERE c.chart_test_name IN (SELECT chart_test_name FROM mt)
