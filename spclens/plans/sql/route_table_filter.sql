-- Route rows passing a user's column conditions.
WITH rt AS ({{route_table}})
SELECT * FROM rt
WHERE entity = 'TCA401' AND starts_with(intro_date, '2026-12-1') AND contains(chill1, 'CPL')
  AND bake3 IS NULL AND slot >= 5
