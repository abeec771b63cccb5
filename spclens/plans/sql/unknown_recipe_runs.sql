-- Runs whose recipe is missing or unnamed.
SELECT r.runkey, r.lot, r.entity, r.lot_recipe_id,
       CASE WHEN c.recipe_id IS NULL THEN 'no_recipe_row' ELSE 'null_recipe' END AS reason
FROM lot_run r LEFT JOIN recipe c ON c.recipe_id = r.lot_recipe_id
WHERE c.recipe_id IS NULL OR c.recipe IS NULL
