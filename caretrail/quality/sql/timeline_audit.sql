SELECT table_name, row_id, 'unreadable_date' AS check_name
FROM (
    SELECT 'patient' AS table_name, patient_id AS row_id, date_of_birth AS written FROM patient
    UNION SELECT 'appointment', appointment_id, scheduled_date FROM appointment
    UNION SELECT 'screening', screening_id, screening_date FROM screening
    UNION SELECT 'follow_up', follow_up_id, follow_up_date FROM follow_up
) ANTI JOIN real_days USING (written)
WHERE written IS NOT NULL
UNION
SELECT 'appointment', appointment_id, 'before_birth'
FROM visits WHERE scheduled_date < date_of_birth
UNION
SELECT 'appointment', appointment_id, 'completed_without_screening'
FROM appointment ANTI JOIN screening USING (appointment_id) WHERE status = 'Completed'
UNION
SELECT 'appointment', appointment_id, 'stale_scheduled'
FROM appointments WHERE status = 'Scheduled' AND scheduled_date < DATE '2025-06-01'
UNION
SELECT 'screening', screening_id, 'appointment_not_completed'
FROM screening JOIN appointment USING (appointment_id) WHERE status IS DISTINCT FROM 'Completed'
UNION
SELECT 'follow_up', follow_up_id, 'before_screening'
FROM follow_ups JOIN screenings USING (screening_id) WHERE follow_up_date < screening_date
UNION
SELECT 'follow_up', follow_up_id, 'screening_not_abnormal'
FROM follow_ups JOIN screenings USING (screening_id) WHERE NOT is_abnormal
