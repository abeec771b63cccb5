-- Sessions by number of lot rows.
SELECT lot_rows, count(*) AS sessions
FROM (SELECT s.spcs_id, (SELECT count(*) FROM spc_lot l WHERE l.spcs_id = s.spcs_id) AS lot_rows
      FROM spc_session s)
GROUP BY lot_rows
