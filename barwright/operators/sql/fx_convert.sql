-- uses: fx_same_day_join
SELECT bar_id, b.series_id, b.ts, rate, open * rate AS open_thb, high * rate AS high_thb, low * rate AS low_thb,
       b.close * rate AS close_thb, close_change * rate AS close_change_thb
FROM bars b JOIN fx_same_day_join USING (bar_id)
