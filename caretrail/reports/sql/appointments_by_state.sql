SELECT state, count(*) AS appointments, count(DISTINCT patient_id) AS patients,
    avg(no_show) AS no_show_rate
FROM master
WHERE state IS NOT NULL
GROUP BY 1
