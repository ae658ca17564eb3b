-- uses: keyed_bars
SELECT w.series_id, w.ts, count(d.ts) AS n_days, arg_min(d.open, d.ts) AS daily_open, max(d.high) AS daily_high,
       min(d.low) AS daily_low, arg_max(d.close, d.ts) AS daily_close,
       CASE WHEN n_days = 0 THEN 'no_days'
            WHEN [daily_open, daily_high, daily_low, daily_close] IS NOT DISTINCT FROM [w.open, w.high, w.low, w.close]
                THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM series weekly
JOIN series daily USING (symbol, exchange)
JOIN keyed_bars w ON w.series_id = weekly.series_id
LEFT JOIN keyed_bars d ON d.series_id = daily.series_id AND date_trunc('week', d.ts) = date_trunc('week', w.ts)
WHERE weekly.interval_code = 'Week' AND daily.interval_code = 'Day'
GROUP BY w.series_id, w.ts, w.open, w.high, w.low, w.close
