-- uses: load_plan, source_adapters as incoming, merged_bars
SELECT bar_id, series_id, ts, open, high, low, close, volume,
       coalesce(CASE WHEN is_due THEN fresh_change END, close_change) AS close_change,
       coalesce(CASE WHEN is_due THEN fresh_pct END, close_change_pct) AS close_change_pct, created_at
FROM (
    SELECT m.*, load_mode = 'initial' OR (load_mode = 'incremental' AND recency <= 10) AS is_due
    FROM merged_bars m LEFT JOIN load_plan USING (series_id)
)
