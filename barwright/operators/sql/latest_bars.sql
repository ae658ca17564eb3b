-- uses: keyed_bars
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY ts DESC))::INTEGER AS recency,
       bar_id, ts, open, high, low, close, volume
FROM keyed_bars
QUALIFY recency <= 10
