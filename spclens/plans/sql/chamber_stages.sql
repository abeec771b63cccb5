-- Stage and route-filter verdict of each distinct chamber name.
SELECT chamber,
       CASE WHEN starts_with(chamber, 'ADH') OR starts_with(chamber, 'CADH') THEN 'adh'
            WHEN starts_with(chamber, 'COT') THEN 'cot'
            WHEN starts_with(chamber, 'ITC') THEN 'itc'
            WHEN starts_with(chamber, 'BCT') THEN 'bct'
            WHEN starts_with(chamber, 'PCT') THEN 'pct'
            WHEN starts_with(chamber, 'DEV') THEN 'dev'
            WHEN starts_with(chamber, 'RGCH') OR starts_with(chamber, 'CGCH') OR starts_with(chamber, 'CPHG')
              OR starts_with(chamber, 'CPHP') OR starts_with(chamber, 'PHP') THEN 'bake'
            WHEN starts_with(chamber, 'CPL') OR starts_with(chamber, 'SCPL') OR starts_with(chamber, 'CLHP') THEN 'chill'
       END AS stage,
       coalesce(chamber LIKE '%ADH%' OR chamber LIKE '%HP%' OR chamber LIKE '%PH%' OR chamber LIKE '%CPHG%'
                OR chamber LIKE '%RGCH%' OR chamber LIKE '%CGCH%' OR chamber LIKE '%CPL%' OR chamber LIKE '%WEE%'
                OR chamber LIKE '%ITC%' OR chamber LIKE '%BCT%' OR chamber LIKE '%COT%' OR chamber LIKE '%PCT%'
                OR chamber LIKE '%DEV%', false) AS in_filter
FROM (SELECT DISTINCT chamber FROM chamber_visit)
