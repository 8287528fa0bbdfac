WITH checked AS (
    SELECT received_at::DATE AS received_date,
        status NOT IN ('Completed', 'No-Show', 'Cancelled', 'Scheduled') AS has_bad_status,
        scheduled_date IS NULL AS is_undated,
        lead_time_days < 0 AS is_backdated,
        p.patient_id IS NULL AS is_unregistered
    FROM appointment_feed LEFT JOIN patient p USING (patient_id)
    WHERE change_type <> 'D'
)
SELECT received_date, count(*) AS n_rows,
    count(*) FILTER (has_bad_status) AS bad_status,
    count(*) FILTER (is_undated) AS missing_date,
    count(*) FILTER (is_backdated) AS negative_lead_time,
    count(*) FILTER (is_unregistered) AS unknown_patient,
    count(*) FILTER (has_bad_status OR is_undated OR is_backdated OR is_unregistered)
        AS failed_rows,
    if(failed_rows = 0, 'PASS', 'WARN') AS status
FROM checked
GROUP BY 1
