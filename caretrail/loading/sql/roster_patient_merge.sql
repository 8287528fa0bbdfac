WITH
winners AS (
    SELECT *, lower(trim(fields[1], ' ')) AS given, lower(trim(fields[2], ' ')) AS surname
    FROM roster_verdicts
    WHERE verdict = 'accepted' AND given <> '' AND surname <> ''
    QUALIFY row_number() OVER (
        PARTITION BY given, surname, born ORDER BY received_at DESC, line_id DESC
    ) = 1
),
matched AS (
    SELECT *, (
        SELECT min(patient_id)
        FROM patients
        WHERE lower(trim(first_name, ' ')) = given AND lower(trim(last_name, ' ')) = surname
            AND date_of_birth = born
    ) AS match_id
    FROM winners
)
SELECT patient_id AS known_patient_id, line_id, patient_id,
    coalesce(plan_id, p.insurance_plan_id) AS insurance_plan_id,
    coalesce(fields[6], p.address) AS address,
    coalesce(fields[7], p.zip_code) AS zip_code,
    if(
        coalesce(plan_id, p.insurance_plan_id) IS DISTINCT FROM p.insurance_plan_id
            OR coalesce(fields[6], p.address) IS DISTINCT FROM p.address
            OR coalesce(fields[7], p.zip_code) IS DISTINCT FROM p.zip_code,
        'updated', 'unchanged'
    ) AS merge_action
FROM patient p LEFT JOIN matched ON match_id = patient_id
UNION ALL
SELECT NULL, line_id,
    (SELECT coalesce(max(patient_id), 0) FROM patient) + row_number() OVER (ORDER BY line_id),
    plan_id, fields[6], fields[7], 'inserted'
FROM matched
WHERE match_id IS NULL
