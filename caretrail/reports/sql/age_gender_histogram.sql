WITH ages AS (
    SELECT gender, round(age * 10)::BIGINT AS tenths,
        min(tenths) OVER () AS lowest, max(tenths) OVER () - min(tenths) OVER () AS span
    FROM master
    WHERE gender IN ('F', 'M') AND age IS NOT NULL
)
SELECT gender, least(30, 1 + 30 * (tenths - lowest) // greatest(span, 1))::INTEGER AS bin,
    (lowest + (bin - 1) * span / 30) / 10 AS lo, (lowest + bin * span / 30) / 10 AS hi,
    count(*) AS n
FROM ages
GROUP BY ALL
