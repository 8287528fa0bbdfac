SELECT strftime(scheduled_date, '%Y-%m') AS month, count(*) AS appointments,
    count(*) FILTER (status = 'No-Show') AS no_shows,
    count(*) FILTER (status = 'Completed') AS completed
FROM appointments
WHERE scheduled_date IS NOT NULL
GROUP BY 1
