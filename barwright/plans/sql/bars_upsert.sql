-- uses: net_loader_rows as incoming, merged_bars
SELECT * EXCLUDE (recency, fresh_change, fresh_pct) FROM merged_bars
