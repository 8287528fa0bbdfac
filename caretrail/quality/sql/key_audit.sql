WITH
rules(table_name, rule_name, column_names) AS (
    VALUES
        ('insurance_type', 'primary_key', ['insurance_plan_id']),
        ('insurance_type', 'unique_key', ['plan_name']),
        ('insurance_type', 'required', ['plan_name', 'coverage_type']),
        ('hospital', 'primary_key', ['hospital_id']),
        ('hospital', 'required', ['hospital_name', 'hospital_type']),
        ('screening_type', 'primary_key', ['screening_type_id']),
        ('screening_type', 'required', ['screening_name']),
        ('patient', 'primary_key', ['patient_id']),
        ('patient', 'required', ['insurance_plan_id']),
        ('clinic_location', 'primary_key', ['location_id']),
        ('clinic_location', 'required', ['hospital_id']),
        ('provider', 'primary_key', ['provider_id']),
        ('provider', 'required', ['hospital_id']),
        ('appointment', 'primary_key', ['appointment_id']),
        ('appointment', 'required', ['patient_id', 'insurance_plan_id', 'location_id']),
        ('appointment', 'required', ['provider_id', 'screening_type_id', 'status']),
        ('screening', 'primary_key', ['screening_id']),
        ('screening', 'unique_key', ['appointment_id']),
        ('screening', 'required', ['appointment_id']),
        ('follow_up', 'primary_key', ['follow_up_id']),
        ('follow_up', 'unique_key', ['screening_id']),
        ('follow_up', 'required', ['screening_id'])
),
all_rows AS (
    SELECT 'insurance_type' AS table_name, COLUMNS(*)::VARCHAR FROM insurance_type
    UNION ALL BY NAME SELECT 'hospital' AS table_name, COLUMNS(*)::VARCHAR FROM hospital
    UNION ALL BY NAME SELECT 'screening_type' AS table_name, COLUMNS(*)::VARCHAR FROM screening_type
    UNION ALL BY NAME SELECT 'patient' AS table_name, COLUMNS(*)::VARCHAR FROM patient
    UNION ALL BY NAME
    SELECT 'clinic_location' AS table_name, COLUMNS(*)::VARCHAR FROM clinic_location
    UNION ALL BY NAME SELECT 'provider' AS table_name, COLUMNS(*)::VARCHAR FROM provider
    UNION ALL BY NAME SELECT 'appointment' AS table_name, COLUMNS(*)::VARCHAR FROM appointment
    UNION ALL BY NAME SELECT 'screening' AS table_name, COLUMNS(*)::VARCHAR FROM screening
    UNION ALL BY NAME SELECT 'follow_up' AS table_name, COLUMNS(*)::VARCHAR FROM follow_up
),
per_column AS (
    SELECT table_name, column_name,
        count(*) - count(cell) AS n_null, count(cell) - count(DISTINCT cell) AS n_surplus
    FROM all_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    GROUP BY ALL
)
SELECT table_name, rule_name, column_name,
    coalesce(
        if(rule_name = 'unique_key', 0, n_null) + if(rule_name = 'required', 0, n_surplus), 0
    ) AS n_violations
FROM (SELECT table_name, rule_name, unnest(column_names) AS column_name FROM rules)
LEFT JOIN per_column USING (table_name, column_name)
