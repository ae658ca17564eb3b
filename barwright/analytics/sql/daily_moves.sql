WITH prices AS (
    SELECT series_id, exchange, ts::DATE AS bar_day, arg_max(close, ts) AS price
    FROM bars JOIN series USING (series_id)
    WHERE interval_code = 'Day' AND ts IS NOT NULL AND close > 0
    GROUP BY ALL
)
SELECT *, lag(price) OVER (PARTITION BY series_id ORDER BY bar_day) AS prev_price, ln(price / prev_price) AS log_return
FROM prices
QUALIFY prev_price IS NOT NULL
