SELECT series_id, ts::DATE AS bar_day, count(*) AS n_bars, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, sum(volume) AS volume,
       sum(close * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0 AND close IS NOT NULL) AS vwap
FROM bars JOIN series USING (series_id)
WHERE ts IS NOT NULL AND coalesce(source, '') IN ('', 'TV')
  AND interval_code IN ('1', '3', '5', '15', '30', '45', '1H', '2H', '3H', '4H')
GROUP BY series_id, bar_day
