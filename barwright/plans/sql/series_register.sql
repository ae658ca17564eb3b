WITH checked AS (
    SELECT *, [rtrim(lower(t), ' ') FOR t IN [symbol, exchange, interval_code]] AS compared,
           CASE WHEN name IS NULL OR symbol IS NULL OR exchange IS NULL OR interval_code IS NULL THEN 'missing'
                WHEN length(name) > 128 OR length(symbol) > 64 OR length(exchange) > 64 OR length(interval_code) > 16
                     OR length(currency) > 100 OR length(unit) > 100 OR length(note) > 256 OR length(source) > 32
                    THEN 'too_long' END AS flaw
    FROM series_requests
), judged AS (
    SELECT *,
           CASE WHEN flaw IS NOT NULL THEN flaw
                WHEN row_number() OVER (PARTITION BY compared, flaw ORDER BY request_id) > 1
                     OR compared IN (SELECT [rtrim(lower(t), ' ') FOR t IN [symbol, exchange, interval_code]] FROM series)
                    THEN 'duplicate'
                ELSE 'added' END AS outcome
    FROM checked
)
SELECT request_id, outcome,
       (SELECT coalesce(max(series_id), 0) FROM series) + row_number() OVER (ORDER BY request_id) AS series_id,
       coalesce(is_active, true) AS is_active, coalesce(retry_max, 3) AS retry_max, TIMESTAMP '2024-02-01' AS created_at
FROM judged WHERE outcome = 'added'
UNION ALL BY NAME
SELECT request_id, outcome FROM judged WHERE outcome <> 'added'
