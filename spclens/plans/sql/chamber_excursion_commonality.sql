-- Per chamber: route rows using it, how many of them are runs behind out-of-control
-- readings, and the lift of that share over the chamber's share of all route rows.
WITH links AS ({{excursion_route_links}}), rt AS ({{route_table}}),
linked AS (
    SELECT DISTINCT run_entity AS entity, intro_date, opn, lot, slot, raw_wafer3 AS waf3, rcp
    FROM links WHERE intro_date IS NOT NULL
), flagged AS (
    SELECT rt.*,
           EXISTS (SELECT 1 FROM linked l
                   WHERE l.entity = rt.entity AND l.intro_date = rt.intro_date
                     AND l.opn IS NOT DISTINCT FROM rt.opn AND l.lot = rt.lot
                     AND l.slot = rt.slot AND l.waf3 = rt.waf3 AND l.rcp = rt.rcp) AS exc
    FROM rt
), used AS (
    SELECT unnest(list_distinct(list_filter(
               [adh, cot, itc, bct, pct, dev, bake1, bake2, bake3, chill1, chill2, chill3, chill4],
               lambda x: x IS NOT NULL))) AS chamber,
           exc
    FROM flagged
), per AS (
    SELECT chamber, count(*) AS runs, count(*) FILTER (WHERE exc) AS excursion_runs
    FROM used GROUP BY chamber
), tot AS (
    SELECT count(*) AS all_runs, count(*) FILTER (WHERE exc) AS all_exc FROM flagged
)
SELECT chamber, runs, excursion_runs, excursion_runs / runs AS excursion_share,
       CASE WHEN all_exc > 0 THEN (excursion_runs / all_exc) / (runs / all_runs) END AS lift
FROM per, tot
