-- uses: keyed_bars, daily_closes
WITH rates AS (
    SELECT bar_day, close AS rate FROM daily_closes WHERE series_id = 1
), months AS (
    SELECT series_id, date_trunc('month', ts)::DATE AS bar_month, count(*) AS n_bars, avg(close) AS avg_close,
           arg_max(close, ts) AS last_close, sum(volume) AS volume,
           avg(close * rate) FILTER (series_id NOT IN (1, 2)) AS avg_close_thb
    FROM keyed_bars SEMI JOIN series USING (series_id) LEFT JOIN rates ON bar_day = ts::DATE
    GROUP BY ALL
)
SELECT m.*, (m.last_close - p.last_close) / nullif(p.last_close, 0) * 100 AS month_change_pct
FROM months m LEFT JOIN months p ON p.series_id = m.series_id AND p.bar_month + INTERVAL 1 MONTH = m.bar_month
