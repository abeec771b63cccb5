-- Wafer runs whose order of stages departs from the usual one of their recipe.
WITH visits AS (
  SELECT v.*, s.stage
  FROM (SELECT DISTINCT * FROM chamber_visit) v
  LEFT JOIN ({{chamber_stages}}) s ON s.chamber = v.chamber
), paths AS (
  SELECT v.runkey, v.wafer, r.lot, r.entity, n.rcp,
         coalesce(list(v.stage ORDER BY v.start_time NULLS FIRST, v.end_time NULLS FIRST,
                                        v.chamber NULLS FIRST, v.state NULLS FIRST)
                  FILTER (WHERE v.stage IS NOT NULL), []) AS path
  FROM visits v
  JOIN lot_run r ON r.runkey = v.runkey
  JOIN ({{recipe_normalize}}) n ON n.recipe_id = r.lot_recipe_id AND n.recipe IS NOT NULL
  GROUP BY ALL
), counts AS (
  SELECT rcp, path, count(*) AS usual_runs, sum(count(*)) OVER (PARTITION BY rcp)::BIGINT AS all_runs
  FROM paths GROUP BY rcp, path
), usual AS (
  SELECT rcp, path AS usual_path, usual_runs, all_runs FROM counts
  QUALIFY row_number() OVER (PARTITION BY rcp ORDER BY usual_runs DESC, path) = 1
)
-- One letter per stage, so that edits of letters are edits of stages.
SELECT runkey, wafer, lot, entity, rcp, path, usual_path,
       levenshtein(
         array_to_string(list_transform(usual_path, lambda s: chr(64 + list_position(['adh', 'cot', 'itc', 'bct', 'pct', 'dev', 'bake', 'chill'], s)::INT)), ''),
         array_to_string(list_transform(path, lambda s: chr(64 + list_position(['adh', 'cot', 'itc', 'bct', 'pct', 'dev', 'bake', 'chill'], s)::INT)), '')
       )::INT AS edits,
       usual_runs, all_runs
FROM paths JOIN usual USING (rcp)
WHERE path <> usual_path
