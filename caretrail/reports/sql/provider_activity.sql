SELECT provider_id, provider_name, specialty,
    count(screening_id) AS total_screenings,
    count(*) FILTER (is_abnormal) AS abnormal_screenings,
    round(10000 * abnormal_screenings / nullif(total_screenings, 0)) / 100 AS abnormal_rate_pct,
    count(*) AS total_appointments,
    count(*) FILTER (status = 'No-Show') AS no_shows,
    round(10000 * no_shows / total_appointments) / 100 AS no_show_rate_pct
FROM provider JOIN appointment USING (provider_id) LEFT JOIN screenings USING (appointment_id)
GROUP BY 1, 2, 3
