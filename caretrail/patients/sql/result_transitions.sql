WITH pairs AS (
    SELECT patient_id, result AS from_result, lead(result) OVER history AS to_result,
        lead(screening_date) OVER history - screening_date AS gap
    FROM patient_screenings
    WHERE screening_date IS NOT NULL
        AND result IN ('Negative', 'Inconclusive', 'Positive', 'Abnormal')
    WINDOW history AS (PARTITION BY patient_id ORDER BY screening_date, screening_id)
)
SELECT from_result, to_result, count(*) AS transitions, count(DISTINCT patient_id) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY from_result) AS share, median(gap) AS median_days
FROM pairs
WHERE to_result IS NOT NULL
GROUP BY 1, 2
