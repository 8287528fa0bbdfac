SELECT coverage_type, ethnicity, education_level, facility_type,
    count(*) AS appointments, count(DISTINCT known_id) AS patients,
    avg(if(status = 'No-Show', 1, 0)) AS no_show_rate,
    avg(if(status = 'Completed', 1, 0)) AS completion_rate
FROM (
    SELECT status, p.patient_id AS known_id,
        coalesce(coverage_type, 'Unknown') AS coverage_type,
        coalesce(p.ethnicity, 'Unknown') AS ethnicity,
        coalesce(p.education_level, 'Unknown') AS education_level,
        coalesce(facility_type, 'Unknown') AS facility_type
    FROM visits LEFT JOIN patient p USING (patient_id)
)
GROUP BY CUBE (coverage_type, ethnicity, education_level, facility_type)
HAVING count(*) > 0
