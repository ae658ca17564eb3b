-- uses: counted_attempts
SELECT run_id, exchange, count(DISTINCT series_id) AS n_loads, count(*) AS n_attempts,
       count(*) FILTER (succeeded AND attempt > 1) AS n_saved, n_loads - count(*) FILTER (succeeded) AS n_unsuccessful,
       coalesce(sum(pow(2, attempt)) FILTER (NOT succeeded AND attempt < retry_limit), 0) AS wait_seconds
FROM counted_attempts JOIN series USING (series_id)
GROUP BY run_id, exchange
