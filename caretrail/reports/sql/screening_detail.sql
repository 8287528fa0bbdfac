SELECT screening_id, appointment_id, screening_date, result, screening_name, screening_modality,
    recommended_age_min, recommended_age_max, patient_id, gender, age_at_screening
FROM aged_screenings
