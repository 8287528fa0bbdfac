SELECT 'state' AS panel, state AS label, count(*) AS appointments, avg(no_show) AS no_show_rate,
    count(DISTINCT patient_id) AS patients,
    printf('%.1f%%', sum(no_show) / count(*) * 100) AS no_show_text
FROM master WHERE state IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'facility_type', facility_type, count(*), avg(no_show), NULL, NULL
FROM master WHERE facility_type IS NOT NULL GROUP BY 2
