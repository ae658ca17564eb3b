-- uses: source_route
SELECT series_id, route, interval_code,
       CASE
           WHEN route = 'TV'
                AND interval_code IN ('1', '3', '5', '15', '30', '45', '1H', '2H', '3H', '4H', 'Day', 'Week', 'Month')
               THEN interval_code
           WHEN route = 'TV' THEN 'Day'
           WHEN route = 'TE' AND interval_code = 'Day' THEN '1d'
           WHEN route = 'TE' THEN '1w'
       END AS resolved_interval
FROM series JOIN source_route USING (series_id)
