WITH latest AS (
    SELECT *
    FROM patient_screenings
    WHERE screening_date < DATE '2025-06-01' AND frequency_guideline > 0
        AND result IN ('Negative', 'Positive', 'Abnormal')
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY screening_date DESC, screening_id DESC
    ) = 1
)
SELECT patient_id, screening_id AS last_screening_id, next_due AS due_date,
    CASE
        WHEN screening_id IS NULL THEN 'never_screened'
        WHEN (20250601 - strftime(date_of_birth, '%Y%m%d')::INTEGER) // 10000 > recommended_age_max
            THEN 'aged_out'
        WHEN next_due >= DATE '2025-06-01' THEN 'up_to_date'
        WHEN patient_id IN (
            SELECT patient_id
            FROM appointments
            WHERE status = 'Scheduled' AND scheduled_date >= DATE '2025-06-01'
        ) THEN 'booked'
        ELSE 'overdue'
    END AS recall_status
FROM patients LEFT JOIN latest USING (patient_id)
