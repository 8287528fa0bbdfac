SELECT patient_id, first_name || ' ' || last_name AS patient_name, date_of_birth,
    (20250601 - strftime(date_of_birth, '%Y%m%d')::INTEGER) // 10000 AS age_years,
    gender, ethnicity, zip_code, education_level, plan_name AS insurance_name, coverage_type
FROM patients LEFT JOIN insurance_type USING (insurance_plan_id)
