SELECT a.*, coalesce(s.retry_max, 3) AS retry_limit, a.error_text IS NULL AND coalesce(a.n_rows, 0) > 0 AS succeeded
FROM (SELECT DISTINCT * FROM attempts) a JOIN series s USING (series_id)
WHERE a.attempt BETWEEN 1 AND coalesce(s.retry_max, 3)
QUALIFY a.attempt <= coalesce(min(a.attempt) FILTER (succeeded) OVER (PARTITION BY a.run_id, a.series_id), a.attempt)
