SELECT appointment_id, change_id, updated_at, false AS is_deleted, patient_id, provider_id,
    parsed AS scheduled_date, coalesce(status, 'Scheduled') AS status
FROM last_changes LEFT JOIN real_days ON written = scheduled_date
WHERE change_type <> 'D'
UNION ALL BY NAME
SELECT appointment_id, change_id, updated_at, true AS is_deleted
FROM last_changes
WHERE change_type = 'D'
