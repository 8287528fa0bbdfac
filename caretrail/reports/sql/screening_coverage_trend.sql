WITH
month_ends AS (
    SELECT last_day(first_day) AS month_end
    FROM range(DATE '2015-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS months(first_day)
),
counted AS (
    FROM patient_screenings
    WHERE result IN ('Negative', 'Positive', 'Abnormal') AND frequency_guideline > 0
),
states AS (
    SELECT month_end, coverage_type, patient_id,
        count(*) FILTER (month_end BETWEEN screening_date AND next_due) > 0 AS is_valid,
        count(*) FILTER (screening_date <= month_end) > 0 AS was_screened
    FROM patients
    JOIN month_ends
        ON (strftime(month_end, '%Y%m%d')::INTEGER - strftime(date_of_birth, '%Y%m%d')::INTEGER)
            // 10000 BETWEEN 21 AND 65
    LEFT JOIN insurance_type USING (insurance_plan_id)
    LEFT JOIN counted USING (patient_id)
    GROUP BY ALL
)
SELECT month_end, coverage_type, count(*) AS eligible,
    count(*) FILTER (is_valid) AS up_to_date,
    count(*) FILTER (was_screened AND NOT is_valid) AS lapsed,
    count(*) FILTER (NOT was_screened) AS never_screened,
    up_to_date / eligible AS up_to_date_rate
FROM states
GROUP BY month_end, coverage_type
