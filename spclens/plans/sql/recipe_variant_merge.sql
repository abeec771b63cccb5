-- Raw recipe names merging into each normalised name.
WITH n AS ({{recipe_normalize}})
SELECT rcp, count(DISTINCT recipe_id) AS recipe_ids, count(DISTINCT recipe) AS raw_names,
       list_sort(list(DISTINCT recipe)) AS variants
FROM n WHERE recipe IS NOT NULL GROUP BY rcp
