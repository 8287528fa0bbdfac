-- Definitions that the cross-check statements share. They favour plainness over speed.
WITH
date_texts AS (
    SELECT date_of_birth AS written FROM patient
    UNION SELECT scheduled_date FROM appointment
    UNION SELECT scheduled_date FROM appointment_feed
    UNION SELECT screening_date FROM screening
    UNION SELECT follow_up_date FROM follow_up
),
real_days AS (
    SELECT written, TRY_CAST(written AS DATE) AS parsed
    FROM date_texts
    WHERE length(written) = 10 AND CAST(TRY_CAST(written AS DATE) AS VARCHAR) = written
),
patients AS (
    SELECT t.* REPLACE (parsed AS date_of_birth)
    FROM patient t LEFT JOIN real_days ON written = t.date_of_birth
),
appointments AS (
    SELECT t.* REPLACE (parsed AS scheduled_date)
    FROM appointment t LEFT JOIN real_days ON written = t.scheduled_date
),
screenings AS (
    SELECT t.* REPLACE (parsed AS screening_date),
        coalesce(result IN ('Positive', 'Abnormal'), false) AS is_abnormal
    FROM screening t LEFT JOIN real_days ON written = t.screening_date
),
follow_ups AS (
    SELECT t.* REPLACE (parsed AS follow_up_date)
    FROM follow_up t LEFT JOIN real_days ON written = t.follow_up_date
),
last_changes AS (
    SELECT *
    FROM appointment_feed
    QUALIFY row_number() OVER (
        PARTITION BY appointment_id ORDER BY updated_at DESC, change_id DESC
    ) = 1
),
visits AS (
    SELECT a.*, p.date_of_birth, p.gender, p.ethnicity, p.education_level, p.zip_code,
        i.plan_name, i.coverage_type, l.city, l.state, l.facility_type,
        d.provider_name, d.specialty, t.screening_name, t.screening_modality
    FROM appointments a
    LEFT JOIN patients p ON p.patient_id = a.patient_id
    LEFT JOIN insurance_type i ON i.insurance_plan_id = a.insurance_plan_id
    LEFT JOIN clinic_location l ON l.location_id = a.location_id
    LEFT JOIN provider d ON d.provider_id = a.provider_id
    LEFT JOIN screening_type t ON t.screening_type_id = a.screening_type_id
),
master AS (
    SELECT v.*, s.result, s.screening_date,
        round((scheduled_date - date_of_birth) / 365.25, 1) + 0.0 AS age,
        CASE
            WHEN age <= 0 THEN NULL
            WHEN age <= 29 THEN '21–29'
            WHEN age <= 39 THEN '30–39'
            WHEN age <= 49 THEN '40–49'
            WHEN age <= 64 THEN '50–64'
            WHEN age <= 200 THEN '65+'
        END AS age_group,
        strftime(scheduled_date, '%Y-%m') AS year_month,
        CAST(year(scheduled_date) AS INTEGER) AS year,
        if(status = 'No-Show', 1, 0) AS no_show,
        if(status = 'Completed', 1, 0) AS completed,
        if(is_abnormal, 1, 0) AS abnormal
    FROM visits v LEFT JOIN screenings s ON s.appointment_id = v.appointment_id
),
patient_screenings AS (
    SELECT DISTINCT s.screening_id, s.screening_date, s.result, s.is_abnormal, a.patient_id,
        a.provider_id, t.screening_modality, t.frequency_guideline, t.recommended_age_max,
        CAST(s.screening_date + to_months(t.frequency_guideline) AS DATE) AS next_due
    FROM screenings s
    JOIN appointment a USING (appointment_id)
    JOIN patient USING (patient_id)
    LEFT JOIN screening_type t USING (screening_type_id)
),
-- The difference of two dates written as YYYYMMDD numbers has the completed years in front.
aged_screenings AS (
    SELECT s.*, t.*, p.patient_id, p.gender,
        (strftime(screening_date, '%Y%m%d')::INTEGER - strftime(date_of_birth, '%Y%m%d')::INTEGER)
            // 10000 AS age_at_screening
    FROM screenings s
    JOIN appointment USING (appointment_id)
    JOIN screening_type t USING (screening_type_id)
    JOIN patients p USING (patient_id)
),
follow_up_gaps AS (
    SELECT screening_id, screening_date, result, follow_up_date,
        CAST(follow_up_date - screening_date AS INTEGER) AS days_to_follow_up
    FROM screenings JOIN follow_ups USING (screening_id)
    WHERE is_abnormal
),
workloads AS (
    SELECT provider_name, specialty,
        count(*) AS total_appointments,
        count(*) FILTER (m.completed = 1) AS completed,
        count(*) FILTER (no_show = 1) AS no_shows,
        count(*) FILTER (abnormal = 1) AS abnormal_screenings,
        sum(no_show) / count(*) AS no_show_rate,
        sum(abnormal) / nullif(sum(m.completed), 0) AS abnormal_rate
    FROM master m
    WHERE provider_name IS NOT NULL AND specialty IS NOT NULL
    GROUP BY provider_name, specialty
),
rule_points AS (
    SELECT appointment_id, status,
        (strftime(scheduled_date, '%Y%m%d')::INTEGER - strftime(date_of_birth, '%Y%m%d')::INTEGER)
            // 10000 AS whole_age,
        least(45, greatest(4,
            CASE coverage_type
                WHEN 'Medicare' THEN 9 WHEN 'Private' THEN 10 WHEN 'ACA' THEN 14
                WHEN 'CHIP' THEN 15 WHEN 'Medicaid' THEN 18 WHEN 'Self-Pay' THEN 26 ELSE 15
            END
            + CASE facility_type
                WHEN 'Private Practice' THEN -3 WHEN 'Hospital Outpatient' THEN -2
                WHEN 'Academic Outpatient' THEN -1 WHEN 'Reproductive Health Clinic' THEN 2
                WHEN 'Community Health Center' THEN 4 WHEN 'FQHC' THEN 6 ELSE 0
            END
            + CASE WHEN whole_age < 30 THEN 8 WHEN whole_age < 40 THEN 4 ELSE 0 END
            + if(education_level IN ('High School', 'Less than High School'), 5, 0)
        )) AS points
    FROM visits
),
features AS (
    SELECT appointment_id, age, lead_time_days,
        coalesce(gender, 'Unknown') AS gender,
        coalesce(ethnicity, 'Unknown') AS ethnicity,
        coalesce(education_level, 'Unknown') AS education_level,
        coalesce(coverage_type, 'Unknown') AS coverage_type,
        coalesce(facility_type, 'Unknown') AS facility_type,
        coalesce(specialty, 'Unknown') AS specialty,
        no_show,
        no_show + completed = 1 AS attended_cohort
    FROM master
    WHERE age IS NOT NULL AND lead_time_days IS NOT NULL
),
roster_fields AS (
    SELECT line_id, received_at,
        CASE WHEN regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^,"]*),){9}') THEN [
            nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] END AS fields,
        CASE WHEN length(fields[3]) = 10 AND TRY_CAST(fields[3] AS DATE)::VARCHAR = fields[3]
            THEN TRY_CAST(fields[3] AS DATE)
        END AS born
    FROM roster_line
    WHERE raw_text IS DISTINCT FROM 'first_name,last_name,date_of_birth,gender,ethnicity,address,'
        || 'zip_code,education_level,plan_name'
),
roster_verdicts AS (
    SELECT r.*, plan_id,
        CASE
            WHEN fields IS NULL THEN 'malformed'
            WHEN born IS NULL THEN 'bad_birth_date'
            WHEN (received_at::DATE - born) / 365.25 NOT BETWEEN 18 AND 100 THEN 'bad_age'
            WHEN fields[4] NOT IN ('F', 'M', 'O') THEN 'bad_gender'
            WHEN plan_id IS NULL THEN 'unknown_plan'
            ELSE 'accepted'
        END AS verdict
    FROM roster_fields r
    LEFT JOIN (SELECT plan_name, min(insurance_plan_id) AS plan_id FROM insurance_type GROUP BY 1)
        ON plan_name = fields[9]
)
