SELECT ethnicity, count(DISTINCT patient_id) AS patients
FROM master
WHERE ethnicity IS NOT NULL
GROUP BY 1
