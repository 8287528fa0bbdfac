SELECT screening_id, patient_id, provider_id, screening_date,
    if(screening_id IN (SELECT screening_id FROM follow_up), 'lost_to_follow_up', 'no_follow_up')
        AS reason,
    (DATE '2025-06-01' - screening_date)::INTEGER AS days_open,
    (
        SELECT min(scheduled_date)
        FROM appointments a
        WHERE a.patient_id = s.patient_id AND status = 'Scheduled'
            AND scheduled_date >= DATE '2025-06-01'
    ) AS next_booking,
    row_number() OVER (PARTITION BY provider_id ORDER BY screening_date NULLS LAST, screening_id)
        AS queue_position
FROM patient_screenings s
WHERE is_abnormal AND NOT EXISTS (
    FROM follow_up f
    WHERE f.screening_id = s.screening_id AND outcome IS DISTINCT FROM 'Lost to Follow-Up'
)
