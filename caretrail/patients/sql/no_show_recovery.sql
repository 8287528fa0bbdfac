SELECT m.appointment_id, m.patient_id, m.scheduled_date AS missed_date,
    k.appointment_id AS next_appointment_id,
    (k.scheduled_date - m.scheduled_date)::INTEGER AS days_to_recovery,
    CASE
        WHEN days_to_recovery <= 90 THEN 'within_90_days'
        WHEN days_to_recovery > 90 THEN 'later'
        WHEN missed_date + 90 >= DATE '2025-06-01' THEN 'too_soon_to_tell'
        ELSE 'never'
    END AS recovery
FROM appointments m
JOIN patient p ON p.patient_id = m.patient_id
LEFT JOIN appointments k
    ON k.patient_id = m.patient_id AND k.status = 'Completed'
    AND k.scheduled_date > m.scheduled_date
WHERE m.status = 'No-Show' AND m.scheduled_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY m.appointment_id ORDER BY k.scheduled_date, k.appointment_id
) = 1
