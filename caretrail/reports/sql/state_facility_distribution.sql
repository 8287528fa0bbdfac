SELECT state, facility_type, count(DISTINCT patient_id) AS unique_patients, count(*) AS appointments
FROM appointment JOIN clinic_location USING (location_id) JOIN patient USING (patient_id)
GROUP BY ALL
