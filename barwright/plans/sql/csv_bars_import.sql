-- uses: offered_csv_bars, revised_csv_bars as incoming, merged_bars
SELECT series_id, ts,
       CASE WHEN conflicts THEN 'conflict' WHEN b.bar_id IS NULL THEN 'inserted'
            WHEN i.series_id IS NULL THEN 'unchanged' ELSE 'updated' END AS action,
       n_rows, m.open, m.high, m.low, m.close, m.volume,
       coalesce(CASE WHEN is_refreshed THEN fresh_change END, m.close_change) AS close_change,
       coalesce(CASE WHEN is_refreshed THEN fresh_pct END, m.close_change_pct) AS close_change_pct
FROM offered_csv_bars
LEFT JOIN bars b USING (series_id, ts)
LEFT JOIN incoming i USING (series_id, ts)
LEFT JOIN merged_bars m USING (series_id, ts)
LEFT JOIN (SELECT DISTINCT series_id, true AS is_refreshed FROM incoming) USING (series_id)
