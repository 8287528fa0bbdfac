WITH panels(panel, provider_name, specialty, total, hits) AS (
    (
        SELECT 'top_providers', provider_name, specialty, total_appointments, no_shows
        FROM workloads ORDER BY total_appointments DESC, provider_name, specialty LIMIT 15
    )
    UNION ALL
    SELECT 'no_show_by_specialty', NULL, specialty, count(*), sum(no_show) FROM master GROUP BY 3
    UNION ALL
    SELECT 'abnormal_by_specialty', NULL, specialty, count(*), sum(abnormal)
    FROM master WHERE completed = 1 GROUP BY 3
)
SELECT panel, provider_name, specialty, total, hits::BIGINT AS hits, hits / total AS rate
FROM panels
WHERE specialty IS NOT NULL
