-- Last chamber of each single-valued stage per run key.
WITH rt AS ({{route_table}})
SELECT entity, intro_date, opn, lot, slot, waf3, rcp, adh, cot, itc, bct, pct, dev FROM rt
