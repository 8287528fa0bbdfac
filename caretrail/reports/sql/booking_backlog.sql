WITH month_ends AS (
    SELECT last_day(first_day) AS month_end
    FROM range(DATE '2015-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) months(first_day)
)
SELECT location_id, month_end, count(*) AS waiting,
    avg(lead_time_days - (scheduled_date - month_end)) AS mean_days_waited,
    max(lead_time_days - (scheduled_date - month_end))::INTEGER AS max_days_waited
FROM appointments
JOIN clinic_location USING (location_id)
JOIN month_ends ON scheduled_date - month_end BETWEEN 1 AND lead_time_days
GROUP BY ALL
