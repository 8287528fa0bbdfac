WITH delays AS (
    SELECT days_to_follow_up AS delay,
        min(delay) OVER () AS lowest, max(delay) OVER () - min(delay) OVER () AS span
    FROM follow_up_gaps
    WHERE delay IS NOT NULL
)
SELECT least(25, 1 + 25 * (delay - lowest) // greatest(span, 1)) AS bin,
    lowest + (bin - 1) * span / 25 AS lo, lowest + bin * span / 25 AS hi, count(*) AS n
FROM delays
GROUP BY ALL
