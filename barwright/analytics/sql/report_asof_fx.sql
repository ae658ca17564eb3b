-- uses: keyed_bars, daily_closes
SELECT b.series_id, ts, r.bar_day AS rate_day, r.close AS rate, (ts::DATE - r.bar_day)::INTEGER AS rate_age_days,
       open * rate AS open_thb, high * rate AS high_thb, low * rate AS low_thb, b.close * rate AS close_thb
FROM keyed_bars b ASOF LEFT JOIN (SELECT * FROM daily_closes WHERE series_id = 1) r ON ts::DATE >= r.bar_day
WHERE b.series_id IN (SELECT series_id FROM series WHERE series_id NOT IN (1, 2))
