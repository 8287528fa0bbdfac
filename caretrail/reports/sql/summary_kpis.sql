SELECT (SELECT count(DISTINCT patient_id) FROM patient) AS total_patients,
    count(*) AS total_appointments,
    count(*) FILTER (status = 'Completed') AS completed_appts,
    completed_appts / greatest(count(*), 1) AS screening_rate,
    count(*) FILTER (status = 'No-Show') / nullif(count(*), 0) AS no_show_rate,
    (SELECT count(*) FROM screening) AS total_screenings,
    (SELECT count(*) FILTER (is_abnormal) / greatest(count(*), 1) FROM screenings) AS abnormal_rate,
    (SELECT count(*) FROM follow_up)
        / (SELECT greatest(count(*), 1) FROM screenings WHERE is_abnormal) AS follow_up_completion
FROM appointment
