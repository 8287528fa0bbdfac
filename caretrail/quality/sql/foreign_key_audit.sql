SELECT 'patient' AS child_table, 'insurance_type' AS parent_table, count(*) AS n_rows,
    count(*) - count(c.insurance_plan_id) AS null_key_rows,
    count(c.insurance_plan_id) - count(p.insurance_plan_id) AS orphan_rows
FROM patient c LEFT JOIN insurance_type p USING (insurance_plan_id)
UNION ALL
SELECT 'clinic_location', 'hospital', count(*), count(*) - count(c.hospital_id),
    count(c.hospital_id) - count(p.hospital_id)
FROM clinic_location c LEFT JOIN hospital p USING (hospital_id)
UNION ALL
SELECT 'provider', 'hospital', count(*), count(*) - count(c.hospital_id),
    count(c.hospital_id) - count(p.hospital_id)
FROM provider c LEFT JOIN hospital p USING (hospital_id)
UNION ALL
SELECT 'appointment', 'patient', count(*),
    count(*) FILTER (c.patient_id IS NULL OR c.insurance_plan_id IS NULL),
    count(c.patient_id) FILTER (c.insurance_plan_id IS NOT NULL) - count(p.patient_id)
FROM appointment c LEFT JOIN patient p USING (patient_id, insurance_plan_id)
UNION ALL
SELECT 'appointment', 'clinic_location', count(*), count(*) - count(c.location_id),
    count(c.location_id) - count(p.location_id)
FROM appointment c LEFT JOIN clinic_location p USING (location_id)
UNION ALL
SELECT 'appointment', 'provider', count(*), count(*) - count(c.provider_id),
    count(c.provider_id) - count(p.provider_id)
FROM appointment c LEFT JOIN provider p USING (provider_id)
UNION ALL
SELECT 'appointment', 'screening_type', count(*), count(*) - count(c.screening_type_id),
    count(c.screening_type_id) - count(p.screening_type_id)
FROM appointment c LEFT JOIN screening_type p USING (screening_type_id)
UNION ALL
SELECT 'screening', 'appointment', count(*), count(*) - count(c.appointment_id),
    count(c.appointment_id) - count(p.appointment_id)
FROM screening c LEFT JOIN appointment p USING (appointment_id)
UNION ALL
SELECT 'follow_up', 'screening', count(*), count(*) - count(c.screening_id),
    count(c.screening_id) - count(p.screening_id)
FROM follow_up c LEFT JOIN (SELECT DISTINCT screening_id FROM screening) p USING (screening_id)
