SELECT coverage_type, count(*) AS total, count(*) FILTER (status = 'No-Show') AS no_shows,
    round(1000 * no_shows / total) / 10 AS no_show_rate_pct
FROM appointment JOIN insurance_type USING (insurance_plan_id)
GROUP BY 1
