-- uses: load_plan, landed_bars, keyed_bars
WITH compared AS (
    SELECT series_id, ts,
           CASE WHEN b.bar_id IS NULL THEN 'feed_only'
                WHEN f.ts IS NULL THEN
                    CASE WHEN ts BETWEEN min(f.ts) OVER whole_series AND max(f.ts) OVER whole_series THEN 'store_only' END
                WHEN [f.open, f.high, f.low, f.close, f.volume] IS NOT DISTINCT FROM [b.open, b.high, b.low, b.close, b.volume]
                    THEN 'same'
                ELSE 'revised' END AS verdict
    FROM landed_bars f FULL JOIN keyed_bars b USING (series_id, ts)
    WINDOW whole_series AS (PARTITION BY series_id)
)
SELECT series_id, count(*) FILTER (verdict = 'same') AS n_same, count(*) FILTER (verdict = 'revised') AS n_revised,
       count(*) FILTER (verdict = 'feed_only') AS n_feed_only, count(*) FILTER (verdict = 'store_only') AS n_store_only,
       min(ts) FILTER (verdict = 'revised') AS oldest_revised
FROM load_plan LEFT JOIN compared USING (series_id)
WHERE route = 'TV'
GROUP BY series_id
