WITH
ages AS (SELECT (DATE '2025-06-01' - date_of_birth) / 365.25 AS age FROM patients),
checks(table_name, check_name, n_rows, n_violations) AS (
    SELECT 'patient', 'missing_birth_date', count(*), count(*) - count(date_of_birth) FROM patient
    UNION ALL
    SELECT 'patient', 'bad_gender', count(*), count(*) FILTER (gender NOT IN ('F', 'M', 'O'))
    FROM patient
    UNION ALL SELECT 'patient', 'under_18', count(*), count(*) FILTER (age < 18) FROM ages
    UNION ALL SELECT 'patient', 'over_100', count(*), count(*) FILTER (age > 100) FROM ages
    UNION ALL
    SELECT 'appointment', 'bad_status', count(*),
        count(*) - count(*) FILTER (status IN ('Completed', 'No-Show', 'Cancelled', 'Scheduled'))
    FROM appointment
    UNION ALL
    SELECT 'appointment', 'missing_date', count(*), count(*) - count(scheduled_date)
    FROM appointment
    UNION ALL
    SELECT 'appointment', 'negative_lead_time', count(*), count(*) FILTER (lead_time_days < 0)
    FROM appointment
    UNION ALL
    SELECT 'screening', 'bad_result', count(*),
        count(*) FILTER (result NOT IN ('Negative', 'Positive', 'Inconclusive', 'Abnormal'))
    FROM screening
    UNION ALL
    SELECT 'screening', 'missing_date', count(*), count(*) - count(screening_date) FROM screening
    UNION ALL
    SELECT 'screening', 'duplicate_appointment_id', count(*),
        count(*) - count(DISTINCT [appointment_id])
    FROM screening
    UNION ALL
    SELECT 'follow_up', 'missing_date', count(*), count(*) - count(follow_up_date) FROM follow_up
    UNION ALL
    SELECT 'follow_up', 'duplicate_screening_id', count(*),
        count(*) - count(DISTINCT [screening_id])
    FROM follow_up
)
SELECT *, if(max(n_violations) OVER (PARTITION BY table_name) = 0, 'PASS', 'WARN') AS status
FROM checks
