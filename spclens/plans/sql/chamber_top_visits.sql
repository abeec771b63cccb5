-- The ten busiest chambers.
WITH c AS (SELECT chamber, count(*) AS visits FROM chamber_visit WHERE chamber IS NOT NULL GROUP BY chamber)
SELECT CAST(row_number() OVER (ORDER BY visits DESC, chamber) AS INTEGER) AS rank, chamber, visits
FROM c ORDER BY visits DESC, chamber LIMIT 10
