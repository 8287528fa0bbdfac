WITH
counted AS (
    SELECT 'insurance_type' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM insurance_type
    UNION ALL BY NAME
    SELECT 'hospital' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM hospital
    UNION ALL BY NAME
    SELECT 'screening_type' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM screening_type
    UNION ALL BY NAME
    SELECT 'patient' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM patient
    UNION ALL BY NAME
    SELECT 'clinic_location' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM clinic_location
    UNION ALL BY NAME
    SELECT 'provider' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM provider
    UNION ALL BY NAME
    SELECT 'appointment' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM appointment
    UNION ALL BY NAME
    SELECT 'screening' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM screening
    UNION ALL BY NAME
    SELECT 'follow_up' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM follow_up
),
per_column AS (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, n)) INTO NAME column_name VALUE present
)
SELECT table_name, column_name, n - present AS n_missing,
    round_even(1000 * (n - present) / n, 0) / 10 AS pct_missing
FROM per_column
WHERE present < n
