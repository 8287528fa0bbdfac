SELECT appointment_id, scheduled_date, status, lead_time_days,
    first_name || ' ' || last_name AS patient_name, gender, ethnicity, education_level,
    coverage_type AS insurance_type, provider_name, specialty, facility_type, state
FROM appointments
JOIN insurance_type USING (insurance_plan_id)
JOIN patient USING (patient_id)
JOIN provider USING (provider_id)
JOIN clinic_location USING (location_id)
