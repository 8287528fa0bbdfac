SELECT appointment_id, points, points / 100 AS risk_score,
    CASE WHEN points < 10 THEN 'Low Risk' WHEN points < 20 THEN 'Moderate Risk' ELSE 'High Risk' END
        AS risk_tier,
    CASE WHEN points < 10 THEN 'green' WHEN points < 20 THEN 'orange' ELSE 'red' END AS tier_color
FROM rule_points
