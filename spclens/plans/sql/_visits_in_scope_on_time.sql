-- In-scope chamber visits loaded at most 24 hours after they ended (or started).
SELECT cv.runkey, lr.entity, lr.lot, CAST(lr.operation AS VARCHAR) AS opn,
       regexp_replace(regexp_replace(rc.recipe, '-[Vv][\t-\r\x{85}\pZ]*$', ''),
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS rcp,
       strftime(lr.introduce_txn_time, '%Y-%m-%d %H:%M:%S') AS intro_date,
       cv.wafer, cv.waf3, cv.slot, cv.chamber, cv.state, cv.start_time, cv.end_time,
       CASE WHEN starts_with(cv.chamber, 'ADH') OR starts_with(cv.chamber, 'CADH') THEN 'adh'
            WHEN starts_with(cv.chamber, 'COT') THEN 'cot'
            WHEN starts_with(cv.chamber, 'ITC') THEN 'itc'
            WHEN starts_with(cv.chamber, 'BCT') THEN 'bct'
            WHEN starts_with(cv.chamber, 'PCT') THEN 'pct'
            WHEN starts_with(cv.chamber, 'DEV') THEN 'dev'
            WHEN starts_with(cv.chamber, 'RGCH') OR starts_with(cv.chamber, 'CGCH')
              OR starts_with(cv.chamber, 'CPHG') OR starts_with(cv.chamber, 'CPHP')
              OR starts_with(cv.chamber, 'PHP') THEN 'bake'
            WHEN starts_with(cv.chamber, 'CPL') OR starts_with(cv.chamber, 'SCPL')
              OR starts_with(cv.chamber, 'CLHP') THEN 'chill'
       END AS stage
FROM chamber_visit cv
JOIN lot_run lr ON lr.runkey = cv.runkey
JOIN recipe rc ON rc.recipe_id = lr.lot_recipe_id
WHERE (cv.chamber LIKE '%ADH%' OR cv.chamber LIKE '%HP%' OR cv.chamber LIKE '%PH%'
       OR cv.chamber LIKE '%CPHG%' OR cv.chamber LIKE '%RGCH%' OR cv.chamber LIKE '%CGCH%'
       OR cv.chamber LIKE '%CPL%' OR cv.chamber LIKE '%WEE%' OR cv.chamber LIKE '%ITC%'
       OR cv.chamber LIKE '%BCT%' OR cv.chamber LIKE '%COT%' OR cv.chamber LIKE '%PCT%'
       OR cv.chamber LIKE '%DEV%')
  AND lr.entity IN ('TCA401', 'TCA402', 'TCB511', 'TCB512', 'TDK610', 'TDK611')
  AND lr.run_txn_time >= TIMESTAMP '2026-12-01 00:00:00'
  AND (lr.lot LIKE 'MNT%' OR lr.lot LIKE 'BRC%')
  AND (rc.recipe LIKE 'C-%' OR rc.recipe LIKE 'ZC-%' OR rc.recipe LIKE 'Flex/C-%'
       OR rc.recipe LIKE 'Flex/ZC-%' OR rc.recipe LIKE 'RAD%')
  AND NOT coalesce(cv.load_time > coalesce(cv.end_time, cv.start_time) + INTERVAL 24 HOUR, false)
