WITH counted AS (
    SELECT provider_id, if(status = 'No-Show', 1, 0) AS missed,
        avg(missed) OVER (PARTITION BY coverage_type, facility_type, education_level) AS p
    FROM visits SEMI JOIN provider USING (provider_id)
    WHERE status IN ('Completed', 'No-Show')
)
SELECT provider_id, count(*) AS appointments, sum(missed)::BIGINT AS observed, sum(p) AS expected,
    observed / nullif(expected, 0) AS observed_to_expected,
    expected + 3 * sqrt(sum(p * (1 - p))) AS upper_limit
FROM counted
GROUP BY 1
