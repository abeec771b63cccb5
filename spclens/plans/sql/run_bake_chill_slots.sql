-- First three bake and four chill chambers per run key.
WITH rt AS ({{route_table}})
SELECT entity, intro_date, opn, lot, slot, waf3, rcp, bake1, bake2, bake3, chill1, chill2, chill3, chill4 FROM rt
