WITH choices(feature, feature_value) AS (
    SELECT 'coverage_type', coverage_type FROM insurance_type
    UNION SELECT 'ethnicity', ethnicity FROM patient
    UNION SELECT 'education_level', education_level FROM patient
    UNION SELECT 'facility_type', facility_type FROM clinic_location
    UNION SELECT 'specialty', specialty FROM provider
)
SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY feature_value))::INTEGER AS sort_order
FROM choices
WHERE feature_value IS NOT NULL
