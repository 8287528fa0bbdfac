WITH RECURSIVE
people AS (
    SELECT patient_id, date_of_birth, zip_code,
        nullif(lower(trim(first_name, ' ')), '') AS given,
        nullif(lower(trim(last_name, ' ')), '') AS surname,
        nullif(lower(trim(address, ' ')), '') AS street
    FROM patients
),
links AS (
    SELECT a.patient_id AS one, b.patient_id AS other
    FROM people a JOIN people b USING (given)
    WHERE if(a.surname = b.surname, 1, 0) + if(a.date_of_birth = b.date_of_birth, 1, 0)
        + if(a.street = b.street AND a.zip_code = b.zip_code, 1, 0) >= 2
),
reachable(patient_id, reached) AS (
    SELECT patient_id, patient_id FROM patient
    UNION
    SELECT patient_id, other FROM reachable JOIN links ON one = reached
)
SELECT patient_id, min(reached) AS person_id, count(*) AS registrations FROM reachable GROUP BY 1
