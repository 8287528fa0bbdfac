SELECT education_level, count(DISTINCT patient_id) AS patients,
    count(DISTINCT appointment_id) AS appointments,
    count(DISTINCT screening_id) AS screenings_completed,
    round(100 * screenings_completed / count(DISTINCT patient_id)) / 100 AS screenings_per_patient
FROM patient
LEFT JOIN (SELECT * FROM appointment WHERE status = 'Completed') USING (patient_id)
LEFT JOIN screening USING (appointment_id)
GROUP BY 1
