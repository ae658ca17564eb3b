-- uses: source_route, daily_closes
WITH named AS (
    SELECT series_id, name, route, (SELECT count(*) FROM daily_closes c WHERE c.series_id = s.series_id) AS n_days
    FROM series s JOIN source_route USING (series_id)
    WHERE interval_code = 'Day'
), common AS (
    SELECT tv.series_id AS tv_series_id, te.series_id AS te_series_id, tv.n_days AS n_tv, te.n_days AS n_te,
           b.bar_day, abs(a.close - b.close) AS difference
    FROM named tv
    JOIN named te ON tv.name = te.name AND tv.route = 'TV' AND te.route = 'TE'
    LEFT JOIN daily_closes a ON a.series_id = tv.series_id
    LEFT JOIN daily_closes b ON b.series_id = te.series_id AND b.bar_day = a.bar_day
)
SELECT tv_series_id, te_series_id, count(bar_day) AS n_both, n_tv - n_both AS n_tv_only, n_te - n_both AS n_te_only,
       count(*) FILTER (difference > 0) AS n_different, max(difference) AS max_abs_diff,
       first(bar_day ORDER BY difference DESC NULLS LAST, bar_day) AS worst_day
FROM common
GROUP BY tv_series_id, te_series_id, n_tv, n_te
