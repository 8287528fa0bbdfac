WITH
cases AS (
    SELECT 'training' AS side, * FROM features
    UNION ALL BY NAME
    SELECT DISTINCT 'request' AS side, * FROM risk_request
    WHERE age IS NOT NULL AND lead_time_days IS NOT NULL
),
banded AS (
    SELECT side,
        floor(age / 10)::BIGINT::VARCHAR AS age,
        floor(lead_time_days / 7)::BIGINT::VARCHAR AS lead_time_days,
        coalesce(COLUMNS('gender|ethnicity|education_level|_type|specialty'), 'Unknown')
    FROM cases
),
shares AS (
    SELECT feature,
        count(*) FILTER (side = 'training') AS trained,
        count(*) FILTER (side = 'request') AS requested,
        (trained + 0.5) / sum(trained + 0.5) OVER (PARTITION BY feature) AS expected,
        sum(trained) OVER (PARTITION BY feature) AS n_trained,
        sum(requested) OVER (PARTITION BY feature) AS n,
        5 * count(*) OVER (PARTITION BY feature) AS prior
    FROM (UNPIVOT banded ON COLUMNS(* EXCLUDE side) INTO NAME feature VALUE band)
    GROUP BY feature, band
)
SELECT feature, n::BIGINT AS n_requests,
    sum(if(trained = 0, requested, 0))::BIGINT AS unseen_requests,
    sum((actual - expected) * ln(actual / expected)) FILTER (n > 0 AND n_trained > 0)
        AS stability_index,
    CASE
        WHEN stability_index >= 0.25 THEN 'major'
        WHEN stability_index >= 0.10 THEN 'moderate'
        WHEN stability_index IS NOT NULL THEN 'none'
    END AS drift
FROM (SELECT *, (requested + prior * expected) / (n + prior) AS actual FROM shares)
GROUP BY feature, n
