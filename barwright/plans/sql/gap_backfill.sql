-- uses: missing_bars as incoming, merged_bars
SELECT series_id, ts, CASE WHEN is_new THEN 'inserted' ELSE 'repaired' END AS action, open, high, low, close, volume,
       coalesce(fresh_change, close_change) AS close_change, coalesce(fresh_pct, close_change_pct) AS close_change_pct
FROM (SELECT *, bar_id NOT IN (SELECT bar_id FROM bars) AS is_new FROM merged_bars)
QUALIFY is_new OR lag(is_new) OVER (PARTITION BY series_id ORDER BY ts)
