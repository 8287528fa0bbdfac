WITH
levels AS (
    SELECT points, count(*) FILTER (status = 'No-Show') AS positives,
        count(*) - positives AS negatives
    FROM rule_points
    GROUP BY 1
),
cut_offs AS (
    SELECT c.points, c.positives,
        sum(if(l.points >= c.points, l.positives, 0))::BIGINT AS true_positives,
        sum(if(l.points >= c.points, l.negatives, 0))::BIGINT AS false_positives,
        sum(if(l.points < c.points, l.positives, 0))::BIGINT AS false_negatives,
        sum(if(l.points < c.points, l.negatives, 0))::BIGINT AS true_negatives,
        true_positives / (true_positives + false_positives) AS precision_score,
        true_positives / greatest(true_positives + false_negatives, 1) AS recall_score,
        sum(l.negatives * (sign(c.points - l.points) + 1) / 2) / nullif(sum(l.negatives), 0)
            AS negatives_beaten
    FROM levels c, levels l
    GROUP BY 1, 2
)
SELECT * EXCLUDE (positives, negatives_beaten),
    sum(positives * negatives_beaten) OVER () / nullif(sum(positives) OVER (), 0) AS roc_auc,
    sum(positives * precision_score) OVER () / greatest(sum(positives) OVER (), 1)
        AS average_precision
FROM cut_offs
