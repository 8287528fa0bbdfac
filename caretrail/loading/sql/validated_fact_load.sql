WITH
of_patients AS (
    SELECT patient_id AS row_id,
        CASE
            WHEN insurance_plan_id IS NULL THEN 'missing_required'
            WHEN insurance_plan_id NOT IN (SELECT insurance_plan_id FROM insurance_type)
                THEN 'unknown_parent'
            ELSE 'loaded'
        END AS verdict
    FROM patient
),
of_appointments AS (
    SELECT appointment_id AS row_id,
        CASE
            WHEN patient_id IS NULL OR insurance_plan_id IS NULL OR location_id IS NULL
                OR provider_id IS NULL OR screening_type_id IS NULL OR status IS NULL
                THEN 'missing_required'
            WHEN patient_id NOT IN (SELECT patient_id FROM patient)
                OR insurance_plan_id NOT IN (SELECT insurance_plan_id FROM insurance_type)
                OR location_id NOT IN (SELECT location_id FROM clinic_location)
                OR provider_id NOT IN (SELECT provider_id FROM provider)
                OR screening_type_id NOT IN (SELECT screening_type_id FROM screening_type)
                THEN 'unknown_parent'
            WHEN patient_id IN (SELECT p.row_id FROM of_patients p WHERE p.verdict <> 'loaded')
                THEN 'rejected_parent'
            ELSE 'loaded'
        END AS verdict
    FROM appointment
),
of_screenings AS (
    SELECT screening_id AS row_id,
        CASE
            WHEN appointment_id IS NULL THEN 'missing_required'
            WHEN parent.verdict IS NULL THEN 'unknown_parent'
            WHEN parent.verdict <> 'loaded' THEN 'rejected_parent'
            WHEN screening_id > min(screening_id) OVER (PARTITION BY appointment_id)
                THEN 'duplicate_parent'
            ELSE 'loaded'
        END AS verdict
    FROM screening LEFT JOIN of_appointments parent ON parent.row_id = appointment_id
),
of_follow_ups AS (
    SELECT follow_up_id AS row_id,
        CASE
            WHEN screening_id IS NULL THEN 'missing_required'
            WHEN parent.verdict IS NULL THEN 'unknown_parent'
            WHEN parent.verdict <> 'loaded' THEN 'rejected_parent'
            WHEN follow_up_id > min(follow_up_id) OVER (PARTITION BY screening_id)
                THEN 'duplicate_parent'
            ELSE 'loaded'
        END AS verdict
    FROM follow_up
    LEFT JOIN (SELECT DISTINCT * FROM of_screenings) parent ON parent.row_id = screening_id
)
SELECT table_name, row_id, count(*) AS copies, verdict
FROM (
    SELECT 'patient' AS table_name, * FROM of_patients
    UNION ALL SELECT 'appointment', * FROM of_appointments
    UNION ALL SELECT 'screening', * FROM of_screenings
    UNION ALL SELECT 'follow_up', * FROM of_follow_ups
)
GROUP BY ALL
