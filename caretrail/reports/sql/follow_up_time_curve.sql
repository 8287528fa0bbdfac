WITH
cases AS (
    SELECT s.screening_id, coverage_type, screening_date,
        min(follow_up_date) FILTER (follow_up_date BETWEEN screening_date AND DATE '2025-05-31')
            AS seen_on
    FROM screenings s
    LEFT JOIN visits USING (appointment_id)
    LEFT JOIN follow_ups USING (screening_id)
    WHERE is_abnormal AND screening_date < DATE '2025-06-01'
    GROUP BY 1, 2, 3
),
daily AS (
    SELECT coverage_type,
        (coalesce(seen_on, DATE '2025-05-31') - screening_date)::INTEGER AS duration_days,
        (sum(count(*)) OVER (PARTITION BY coverage_type ORDER BY duration_days DESC))::BIGINT
            AS at_risk,
        count(seen_on) AS followed_up
    FROM cases
    GROUP BY 1, 2
)
SELECT *,
    product(1 - followed_up / at_risk) OVER (PARTITION BY coverage_type ORDER BY duration_days)
        AS still_waiting
FROM daily
WHERE followed_up > 0
