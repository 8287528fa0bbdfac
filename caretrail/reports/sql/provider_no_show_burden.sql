SELECT provider_name, specialty, count(*) AS total_appointments,
    count(*) FILTER (status = 'No-Show') AS no_shows,
    count(*) FILTER (status = 'Completed') AS completed,
    round(1000 * no_shows / total_appointments) / 10 AS no_show_rate_pct
FROM provider JOIN appointment USING (provider_id)
GROUP BY provider_id, 1, 2
