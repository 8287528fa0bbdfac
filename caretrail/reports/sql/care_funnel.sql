SELECT year(scheduled_date)::INTEGER AS year, coverage_type,
    count(DISTINCT v.appointment_id) AS booked,
    count(DISTINCT v.appointment_id) FILTER (status = 'Completed') AS completed,
    count(DISTINCT s.appointment_id) AS screened,
    count(DISTINCT s.appointment_id) FILTER (is_abnormal) AS abnormal,
    count(DISTINCT s.appointment_id) FILTER (follow_up_id IS NOT NULL) AS followed_up,
    count(DISTINCT s.appointment_id) FILTER (outcome = 'Resolved') AS resolved
FROM visits v
LEFT JOIN screenings s ON s.appointment_id = if(status = 'Completed', v.appointment_id, NULL)
LEFT JOIN follow_up f ON f.screening_id = if(is_abnormal, s.screening_id, NULL)
GROUP BY 1, 2
