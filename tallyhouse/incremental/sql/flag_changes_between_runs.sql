SELECT order_id, flag, if(has, 'raised', 'cleared') AS change
FROM (SELECT order_id, flag, bool_or(raised) AS had FROM half_year_order_flags GROUP BY ALL)
JOIN (SELECT order_id, flag, bool_or(raised) AS has FROM order_flags GROUP BY ALL)
    USING (order_id, flag)
WHERE had <> has
