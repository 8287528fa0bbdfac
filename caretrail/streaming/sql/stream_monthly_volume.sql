WITH current_versions AS (
    SELECT *
    FROM (FROM appointment UNION ALL BY NAME FROM appointment_feed)
    QUALIFY row_number() OVER (
        PARTITION BY appointment_id ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST
    ) = 1
)
SELECT strftime(parsed, '%Y-%m') AS year_month, count(*) AS appointments,
    count(*) FILTER (status = 'Completed') AS completed,
    count(*) FILTER (status = 'No-Show') AS no_shows
FROM current_versions LEFT JOIN real_days ON written = scheduled_date
WHERE change_type IS DISTINCT FROM 'D'
GROUP BY 1
