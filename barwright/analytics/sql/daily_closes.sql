-- uses: keyed_bars
SELECT series_id, ts::DATE AS bar_day, arg_max(close, ts) AS close FROM keyed_bars WHERE close IS NOT NULL GROUP BY ALL
