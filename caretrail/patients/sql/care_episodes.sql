WITH
stretches AS (
    SELECT *,
        (SELECT count(DISTINCT follow_up_id) FROM follow_up f WHERE f.screening_id = s.screening_id)
            AS actions,
        count(*) FILTER (result = 'Negative') OVER (
            PARTITION BY patient_id ORDER BY screening_date, screening_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS negatives_before
    FROM patient_screenings s
    WHERE screening_date IS NOT NULL
),
members AS (
    SELECT *
    FROM stretches
    QUALIFY bool_or(is_abnormal) OVER (
        PARTITION BY patient_id, negatives_before ORDER BY screening_date, screening_id
    )
)
SELECT first(screening_id ORDER BY screening_date, screening_id) AS first_screening_id, patient_id,
    min(screening_date) AS opened_on, max(screening_date) FILTER (result = 'Negative') AS closed_on,
    count(*) AS screenings, count(*) FILTER (is_abnormal) AS abnormal_screenings,
    sum(actions)::BIGINT AS follow_ups,
    string_agg(coalesce(screening_modality, 'Unknown'), '>' ORDER BY screening_date, screening_id)
        AS pathway
FROM members
GROUP BY patient_id, negatives_before
