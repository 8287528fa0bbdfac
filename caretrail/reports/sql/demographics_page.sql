WITH panels(panel, label, total, hits) AS (
    SELECT 'no_show_by_coverage', coverage_type, count(*), sum(no_show) FROM master GROUP BY 2
    UNION ALL
    SELECT 'no_show_by_ethnicity', ethnicity, count(*), sum(no_show) FROM master GROUP BY 2
    UNION ALL
    SELECT 'completion_by_education', education_level, count(*), sum(completed)
    FROM master GROUP BY 2
    UNION ALL
    SELECT 'patients_by_ethnicity', ethnicity, count(DISTINCT patient_id), NULL
    FROM master GROUP BY 2
    UNION ALL
    SELECT 'completed_by_age_group', age_group, count(*), NULL
    FROM master WHERE completed = 1 GROUP BY 2
)
SELECT panel, label, total, hits::BIGINT AS hits, hits / total AS rate
FROM panels
WHERE label IS NOT NULL
