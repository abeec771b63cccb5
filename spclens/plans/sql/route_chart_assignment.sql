-- Route rows under every chart whose recipes contain them.
WITH rt AS ({{route_table}})
SELECT c.chart_test_name, rt.entity, rt.intro_date, rt.opn, rt.lot, rt.slot, rt.waf3, rt.rcp
FROM chart_config c JOIN rt ON list_contains(c.recipes, rt.rcp)
