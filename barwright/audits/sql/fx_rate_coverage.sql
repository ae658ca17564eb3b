WITH days AS (
    SELECT ts::DATE AS bar_day, count(*) FILTER (is_counted) AS n_bars,
           count(*) FILTER (is_counted AND upper(trim(currency, ' ')) IS DISTINCT FROM 'USD') AS n_not_usd,
           count(*) FILTER (series_id = 1) AS n_rate_bars, count(close) FILTER (series_id = 1) AS n_rates
    FROM (SELECT *, name IS NOT NULL AND series_id NOT IN (1, 2) AS is_counted FROM bars LEFT JOIN series USING (series_id))
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_bars * greatest(n_rate_bars, 1) AS n_report_rows,
       CASE WHEN n_rates = 0 THEN 'missing' WHEN n_rate_bars > 1 THEN 'repeated' ELSE 'ok' END AS coverage
FROM days
WHERE n_bars > 0
