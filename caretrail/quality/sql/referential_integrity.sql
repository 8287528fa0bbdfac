SELECT 'appointment' AS child_table, 'patient' AS parent_table, 'patient_id' AS key_column,
    count(DISTINCT patient_id) AS orphan_keys
FROM appointment ANTI JOIN patient USING (patient_id)
UNION ALL
SELECT 'screening', 'appointment', 'appointment_id', count(DISTINCT appointment_id)
FROM screening ANTI JOIN appointment USING (appointment_id)
UNION ALL
SELECT 'follow_up', 'screening', 'screening_id', count(DISTINCT screening_id)
FROM follow_up ANTI JOIN screening USING (screening_id)
