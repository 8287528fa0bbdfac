SELECT status, count(*) AS total_appointments,
    round(1000 * count(*) / (SELECT count(*) FROM appointment)) / 10 AS pct
FROM appointment
GROUP BY 1
