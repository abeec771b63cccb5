-- Each recipe with its normalised name.
SELECT recipe_id, recipe,
       regexp_replace(regexp_replace(recipe, '-[Vv][\t-\r\x{85}\pZ]*$', ''),
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS rcp
FROM recipe
