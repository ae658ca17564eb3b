-- uses: daily_moves
WITH moves AS (
    SELECT *, round_even((price - prev_price) / prev_price * 100 * 1e6, 0) / 1e6 AS change_pct FROM daily_moves
)
SELECT bar_day, CASE WHEN change_pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (PARTITION BY bar_day, side ORDER BY abs(change_pct) DESC, series_id))::INTEGER AS place,
       series_id, price, change_pct
FROM moves
WHERE change_pct <> 0
QUALIFY place <= 10
