SELECT screening_name, recommended_age_min, recommended_age_max, count(*) AS total_screenings,
    count(*) FILTER (age_at_screening BETWEEN recommended_age_min AND recommended_age_max)
        AS in_guideline_range,
    round(1000 * in_guideline_range / total_screenings) / 10 AS guideline_compliance_pct
FROM aged_screenings
GROUP BY screening_type_id, 1, 2, 3
