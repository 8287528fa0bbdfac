SELECT count(DISTINCT patient_id) AS total_patients FROM patient
