SELECT 'insurance_type' AS table_name, 1 AS load_order, count(*) AS n_rows,
    count(DISTINCT insurance_plan_id) AS distinct_ids,
    NULL::BIGINT AS null_dates, NULL::DATE AS min_date, NULL::DATE AS max_date
FROM insurance_type
UNION ALL
SELECT 'hospital', 2, count(*), count(DISTINCT hospital_id), NULL, NULL, NULL
FROM hospital
UNION ALL
SELECT 'screening_type', 3, count(*), count(DISTINCT screening_type_id), NULL, NULL, NULL
FROM screening_type
UNION ALL
SELECT 'patient', 4, count(*), count(DISTINCT patient_id),
    count(*) - count(date_of_birth), min(date_of_birth), max(date_of_birth)
FROM patients
UNION ALL
SELECT 'clinic_location', 5, count(*), count(DISTINCT location_id), NULL, NULL, NULL
FROM clinic_location
UNION ALL
SELECT 'provider', 6, count(*), count(DISTINCT provider_id), NULL, NULL, NULL
FROM provider
UNION ALL
SELECT 'appointment', 7, count(*), count(DISTINCT appointment_id),
    count(*) - count(scheduled_date), min(scheduled_date), max(scheduled_date)
FROM appointments
UNION ALL
SELECT 'screening', 8, count(*), count(DISTINCT screening_id),
    count(*) - count(screening_date), min(screening_date), max(screening_date)
FROM screenings
UNION ALL
SELECT 'follow_up', 9, count(*), count(DISTINCT follow_up_id),
    count(*) - count(follow_up_date), min(follow_up_date), max(follow_up_date)
FROM follow_ups
