SELECT bar_id, series_id, ts,
       concat_ws(',',
           CASE WHEN series_id IS NULL OR ts IS NULL THEN 'null_key' END,
           CASE WHEN list_count([open, high, low, close]) < 4 THEN 'null_price' END,
           CASE WHEN high < low THEN 'high_below_low' END,
           CASE WHEN greatest(open, close) > high OR least(open, close) < low THEN 'outside_range' END,
           CASE WHEN close = 0 THEN 'zero_close' END,
           CASE WHEN volume < 0 THEN 'negative_volume' END) AS faults
FROM bars
WHERE faults <> ''
