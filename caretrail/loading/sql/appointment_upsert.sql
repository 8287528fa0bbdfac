WITH applied AS (
    SELECT c.*, if(a.appointment_id IS NULL, 'inserted', 'updated') AS origin
    FROM last_changes c LEFT JOIN appointment a ON a.appointment_id = c.appointment_id
    WHERE a.updated_at IS NULL OR a.updated_at <= c.updated_at
)
SELECT *, 'kept' AS origin
FROM appointment
WHERE appointment_id NOT IN (SELECT appointment_id FROM applied)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, received_at)
    REPLACE (coalesce(status, 'Scheduled') AS status)
FROM applied
WHERE change_type <> 'D'
