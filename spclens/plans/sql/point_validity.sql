-- Validity of every chart point from its two flags.
SELECT chart_point_seq, valid_flag, standard_flag, CASE WHEN valid_flag = 'N' OR standard_flag = 'N' THEN 'N' ELSE 'Y' END AS valid
FROM spc_chart_point
