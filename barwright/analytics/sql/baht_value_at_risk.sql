-- uses: report_asof_fx
WITH prices AS (
    SELECT series_id, exchange, ts::DATE AS bar_day, arg_max(close_thb, ts) AS price
    FROM report_asof_fx JOIN series USING (series_id)
    WHERE interval_code = 'Day' AND rate > 0 AND close_thb > 0
    GROUP BY ALL
), baskets AS (
    SELECT exchange, bar_day, count(*) AS n_series, avg(own_loss) AS loss
    FROM (SELECT *, 1 - price / lag(price) OVER (PARTITION BY series_id ORDER BY bar_day) AS own_loss FROM prices)
    WHERE own_loss IS NOT NULL
    GROUP BY ALL
), windowed AS (
    SELECT *, list_reverse_sort(list(loss) OVER w) AS earlier
    FROM baskets WINDOW w AS (PARTITION BY exchange ORDER BY bar_day ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (earlier), len(earlier) AS n_days, earlier[(n_days + 19) // 20] AS value_at_risk,
       list_avg(earlier[1:(n_days + 19) // 20]) AS expected_shortfall, loss - value_at_risk > 1e-12 AS breach
FROM windowed
WHERE len(earlier) >= 20
