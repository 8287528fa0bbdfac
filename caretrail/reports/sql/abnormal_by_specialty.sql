SELECT specialty, count(*) AS total_screenings, count(*) FILTER (is_abnormal) AS abnormal,
    round(1000 * abnormal / total_screenings) / 10 AS abnormal_rate_pct
FROM screenings JOIN appointment USING (appointment_id) JOIN provider USING (provider_id)
GROUP BY 1
