SELECT state, count(*) AS appointments, count(DISTINCT patient_id) AS patients,
    printf('%.1f%%', sum(no_show) / count(*) * 100) AS no_show_text
FROM master
WHERE state IS NOT NULL
GROUP BY 1
