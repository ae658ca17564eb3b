-- uses: landed_bars as incoming, merged_bars
SELECT bar_id, series_id, ts, open, high, low, close, volume,
       coalesce(CASE WHEN is_due THEN fresh_change END, close_change) AS close_change,
       coalesce(CASE WHEN is_due THEN fresh_pct END, close_change_pct) AS close_change_pct, created_at
FROM (SELECT *, series_id IN (SELECT series_id FROM incoming) AS is_due FROM merged_bars)
