SELECT series_id, source,
       CASE WHEN coalesce(source, '') IN ('', 'TV') THEN 'TV' WHEN source = 'TE' THEN 'TE' ELSE 'unknown' END AS route
FROM series
