SELECT line_id, verdict, fields[1] AS first_name, fields[2] AS last_name, born AS date_of_birth,
    fields[4] AS gender, fields[5] AS ethnicity, fields[6] AS address, fields[7] AS zip_code,
    fields[8] AS education_level, plan_id AS insurance_plan_id
FROM roster_verdicts
WHERE verdict = 'accepted'
UNION ALL BY NAME
SELECT line_id, verdict FROM roster_verdicts WHERE verdict <> 'accepted'
