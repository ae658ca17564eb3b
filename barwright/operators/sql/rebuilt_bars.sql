-- uses: change_defined_filter
SELECT b.* REPLACE (coalesce(c.close_change, b.close_change) AS close_change,
                    coalesce(c.close_change_pct, b.close_change_pct) AS close_change_pct)
FROM bars b LEFT JOIN change_defined_filter c USING (bar_id)
