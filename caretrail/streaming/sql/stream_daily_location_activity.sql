SELECT location_id, updated_at::DATE AS activity_date, facility_type, count(*) AS changes,
    count(*) FILTER (change_type = 'I') AS bookings,
    count(*) FILTER (status = 'Cancelled') AS cancellations,
    count(*) FILTER (status = 'No-Show') AS no_shows,
    count(*) FILTER (received_at > updated_at + INTERVAL 24 HOURS) AS late_changes
FROM (SELECT DISTINCT * FROM appointment_feed) JOIN clinic_location USING (location_id)
WHERE change_type <> 'D'
GROUP BY 1, 2, 3
