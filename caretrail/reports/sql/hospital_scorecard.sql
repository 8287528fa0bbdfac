WITH yearly AS (
    SELECT hospital_id, year(scheduled_date)::INTEGER AS year, hospital_name,
        count(DISTINCT appointment_id) AS appointments,
        count(DISTINCT appointment_id) FILTER (status = 'No-Show') / count(DISTINCT appointment_id)
            AS no_show_rate,
        count(DISTINCT screening_id) AS screenings,
        count(DISTINCT screening_id) FILTER (is_abnormal) / nullif(count(DISTINCT screening_id), 0)
            AS abnormal_rate,
        count(DISTINCT screening_id) FILTER (is_abnormal AND follow_up_id IS NOT NULL)
            / nullif(count(DISTINCT screening_id) FILTER (is_abnormal), 0) AS follow_up_rate
    FROM appointments
    JOIN clinic_location USING (location_id)
    JOIN hospital USING (hospital_id)
    LEFT JOIN screenings USING (appointment_id)
    LEFT JOIN follow_up USING (screening_id)
    WHERE scheduled_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT y.*, earlier.no_show_rate AS previous_no_show_rate,
    (rank() OVER (PARTITION BY y.year ORDER BY y.no_show_rate))::INTEGER AS no_show_rank
FROM yearly y
LEFT JOIN yearly earlier ON earlier.hospital_id = y.hospital_id AND earlier.year = y.year - 1
