-- Each distinct chart subset with every particle-size label removed.
SELECT spc_chart_subset, replace(spc_chart_subset, 'PARTICLE_SIZE=', '') AS subset
FROM (SELECT DISTINCT spc_chart_subset FROM spc_chart_point)
