-- Route rows per recipe and chamber combination.
WITH rt AS ({{route_table}})
SELECT rcp, adh, cot, itc, bct, pct, dev, bake1, bake2, bake3, chill1, chill2, chill3, chill4, count(*) AS route_rows, count(DISTINCT entity) AS tools
FROM rt GROUP BY rcp, adh, cot, itc, bct, pct, dev, bake1, bake2, bake3, chill1, chill2, chill3, chill4
