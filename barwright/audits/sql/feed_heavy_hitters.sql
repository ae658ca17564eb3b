SELECT symbol, exchange, interval_code, count(*) AS est_rows, (SELECT count(*) FROM feed) AS total_rows
FROM feed
GROUP BY symbol, exchange, interval_code
HAVING count(*) * 1000 >= (SELECT count(*) FROM feed)
