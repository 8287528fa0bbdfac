WITH bookings AS (
    SELECT status, lead_time_days, (
        SELECT least(count(*), 3)::INTEGER
        FROM appointments m
        WHERE m.patient_id = a.patient_id AND m.status = 'No-Show'
            AND a.scheduled_date - m.scheduled_date - a.lead_time_days BETWEEN 1 AND 730
    ) AS prior_no_shows
    FROM appointments a SEMI JOIN patient USING (patient_id)
    WHERE status IN ('Completed', 'No-Show') AND scheduled_date IS NOT NULL AND lead_time_days >= 0
)
SELECT prior_no_shows,
    CASE
        WHEN lead_time_days <= 7 THEN '0-7'
        WHEN lead_time_days <= 14 THEN '8-14'
        WHEN lead_time_days <= 30 THEN '15-30'
        WHEN lead_time_days <= 60 THEN '31-60'
        ELSE '61+'
    END AS lead_band,
    count(*) AS total, count(*) FILTER (status = 'No-Show') AS no_shows,
    no_shows / total AS no_show_rate
FROM bookings
GROUP BY 1, 2
