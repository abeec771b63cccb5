-- Global display position of every route row.
WITH rt AS ({{route_table}})
SELECT entity, intro_date, opn, lot, slot, waf3, rcp, row_number() OVER (ORDER BY intro_date DESC, slot DESC, entity NULLS FIRST, opn NULLS FIRST, lot NULLS FIRST, waf3 NULLS FIRST, rcp NULLS FIRST) AS row_pos FROM rt
