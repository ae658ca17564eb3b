SELECT * FROM bars WHERE series_id IS NOT NULL AND ts IS NOT NULL
