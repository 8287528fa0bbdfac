SELECT DISTINCT provider_id, scheduled_date,
    count(*) OVER (PARTITION BY provider_id, scheduled_date) AS appointments,
    count(*) OVER recent AS appointments_90d,
    count(*) FILTER (status = 'No-Show') OVER recent AS no_shows_90d,
    no_shows_90d / appointments_90d AS no_show_rate_90d
FROM appointments JOIN provider USING (provider_id)
WHERE scheduled_date IS NOT NULL
WINDOW recent AS (
    PARTITION BY provider_id ORDER BY scheduled_date
    RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW
)
