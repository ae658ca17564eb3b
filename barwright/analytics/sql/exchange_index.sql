-- uses: daily_moves
WITH days AS (
    SELECT exchange, bar_day, count(*) AS n_series, count(*) FILTER (price / prev_price > 1) AS n_up,
           count(*) FILTER (price / prev_price < 1) AS n_down, avg(price / prev_price) AS mean_ratio
    FROM daily_moves
    GROUP BY ALL
)
SELECT *, 100 * product(mean_ratio) OVER (PARTITION BY exchange ORDER BY bar_day) AS index_level FROM days
