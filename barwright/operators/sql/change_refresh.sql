-- uses: load_plan, true_changes, bar_ordinal
SELECT bar_id, series_id, ts, load_mode, close, prev_close, close_change, close_change_pct
FROM true_changes JOIN bar_ordinal USING (bar_id, series_id, ts) JOIN load_plan USING (series_id)
WHERE close_change IS NOT NULL AND (load_mode = 'initial' OR recency <= 10)
