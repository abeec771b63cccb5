-- Route rows that change once late-loaded visits are included.
WITH full_rt AS ({{route_table}}),
on_time_rt AS ({{_route_table_on_time}}),
j AS (
    SELECT a.lot AS a_lot, a.waf3 AS a_waf3, a.entity AS a_entity, a.slot AS a_slot, a.state AS a_state,
           a.opn AS a_opn, a.rcp AS a_rcp, a.intro_date AS a_intro_date, a.adh AS a_adh, a.cot AS a_cot,
           a.itc AS a_itc, a.bct AS a_bct, a.pct AS a_pct, a.dev AS a_dev, a.bake1 AS a_bake1,
           a.bake2 AS a_bake2, a.bake3 AS a_bake3, a.chill1 AS a_chill1, a.chill2 AS a_chill2,
           a.chill3 AS a_chill3, a.chill4 AS a_chill4,
           b.lot AS b_lot, b.waf3 AS b_waf3, b.entity AS b_entity, b.slot AS b_slot, b.state AS b_state,
           b.opn AS b_opn, b.rcp AS b_rcp, b.intro_date AS b_intro_date, b.adh AS b_adh, b.cot AS b_cot,
           b.itc AS b_itc, b.bct AS b_bct, b.pct AS b_pct, b.dev AS b_dev, b.bake1 AS b_bake1,
           b.bake2 AS b_bake2, b.bake3 AS b_bake3, b.chill1 AS b_chill1, b.chill2 AS b_chill2,
           b.chill3 AS b_chill3, b.chill4 AS b_chill4,
           a.lot IS NOT NULL AS in_a, b.lot IS NOT NULL AS in_b
    FROM full_rt a FULL JOIN on_time_rt b
      ON a.entity = b.entity AND a.intro_date = b.intro_date AND a.opn IS NOT DISTINCT FROM b.opn
     AND a.lot = b.lot AND a.slot = b.slot AND a.waf3 = b.waf3 AND a.rcp = b.rcp
), d AS (
    SELECT coalesce(a_entity, b_entity) AS entity, coalesce(a_intro_date, b_intro_date) AS intro_date,
           coalesce(a_opn, b_opn) AS opn, coalesce(a_lot, b_lot) AS lot, coalesce(a_slot, b_slot) AS slot,
           coalesce(a_waf3, b_waf3) AS waf3, coalesce(a_rcp, b_rcp) AS rcp,
           CASE WHEN NOT in_b THEN 'added' WHEN NOT in_a THEN 'removed' ELSE 'changed' END AS change,
           list_filter([
               CASE WHEN a_lot IS DISTINCT FROM b_lot THEN 'lot' END,
               CASE WHEN a_waf3 IS DISTINCT FROM b_waf3 THEN 'waf3' END,
               CASE WHEN a_entity IS DISTINCT FROM b_entity THEN 'entity' END,
               CASE WHEN a_slot IS DISTINCT FROM b_slot THEN 'slot' END,
               CASE WHEN a_state IS DISTINCT FROM b_state THEN 'state' END,
               CASE WHEN a_opn IS DISTINCT FROM b_opn THEN 'opn' END,
               CASE WHEN a_rcp IS DISTINCT FROM b_rcp THEN 'rcp' END,
               CASE WHEN a_intro_date IS DISTINCT FROM b_intro_date THEN 'intro_date' END,
               CASE WHEN a_adh IS DISTINCT FROM b_adh THEN 'adh' END,
               CASE WHEN a_cot IS DISTINCT FROM b_cot THEN 'cot' END,
               CASE WHEN a_itc IS DISTINCT FROM b_itc THEN 'itc' END,
               CASE WHEN a_bct IS DISTINCT FROM b_bct THEN 'bct' END,
               CASE WHEN a_pct IS DISTINCT FROM b_pct THEN 'pct' END,
               CASE WHEN a_dev IS DISTINCT FROM b_dev THEN 'dev' END,
               CASE WHEN a_bake1 IS DISTINCT FROM b_bake1 THEN 'bake1' END,
               CASE WHEN a_bake2 IS DISTINCT FROM b_bake2 THEN 'bake2' END,
               CASE WHEN a_bake3 IS DISTINCT FROM b_bake3 THEN 'bake3' END,
               CASE WHEN a_chill1 IS DISTINCT FROM b_chill1 THEN 'chill1' END,
               CASE WHEN a_chill2 IS DISTINCT FROM b_chill2 THEN 'chill2' END,
               CASE WHEN a_chill3 IS DISTINCT FROM b_chill3 THEN 'chill3' END,
               CASE WHEN a_chill4 IS DISTINCT FROM b_chill4 THEN 'chill4' END
           ], lambda x: x IS NOT NULL) AS changed_columns
    FROM j
)
SELECT * FROM d WHERE len(changed_columns) > 0
