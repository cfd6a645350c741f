SELECT flag, flagged_rows, (SELECT count(*) FROM flagged_orders) AS saved_rows FROM flag_totals
