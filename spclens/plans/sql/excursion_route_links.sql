-- Each out-of-control valid reading with the latest earlier run of the same wafer.
WITH mt AS ({{measurement_table}}), rt AS ({{route_table}}),
r AS (SELECT row_number() OVER () AS rid, * FROM mt WHERE valid = 'Y' AND zone IN (4, -4)),
c AS (
    SELECT r.rid, rt.*,
           row_number() OVER (PARTITION BY r.rid ORDER BY rt.intro_date DESC, rt.entity DESC NULLS LAST,
                              rt.opn DESC NULLS LAST, rt.slot DESC NULLS LAST, rt.rcp DESC NULLS LAST) AS pick
    FROM r JOIN rt ON rt.lot = r.lot AND rt.waf3 = r.raw_wafer3
                  AND strptime(rt.intro_date, '%Y-%m-%d %H:%M:%S') <= r.entity_data_collect_date
)
SELECT r.spcs_id, r.chart_point_seq, r.measurement_id, r.lot, r.raw_wafer3, r.entity AS measured_entity,
       r.entity_data_collect_date, r.zone, c.entity AS run_entity, c.intro_date, c.opn, c.slot, c.rcp,
       c.cot, c.adh, c.bake1, c.chill1
FROM r LEFT JOIN c ON c.rid = r.rid AND c.pick = 1
