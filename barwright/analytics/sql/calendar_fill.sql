-- uses: daily_closes
WITH calendar AS (
    SELECT series_id, unnest(generate_series(min(bar_day), max(bar_day), INTERVAL 1 DAY))::DATE AS bar_day
    FROM daily_closes JOIN series USING (series_id)
    WHERE interval_code = 'Day'
    GROUP BY series_id
)
SELECT d.series_id, d.bar_day, c.close, (d.bar_day - c.bar_day)::INTEGER AS days_carried
FROM calendar d ASOF JOIN daily_closes c ON d.series_id = c.series_id AND d.bar_day >= c.bar_day
