WITH
tagged AS (
    SELECT *, [
        '1' || gender, '2' || ethnicity, '3' || education_level,
        '4' || coverage_type, '5' || facility_type, '6' || specialty
    ] AS tags
    FROM features
),
placed AS (
    SELECT *, (SELECT list(DISTINCT tag ORDER BY tag) FROM (SELECT unnest(tags) AS tag FROM tagged))
        AS all_tags
    FROM tagged
)
SELECT appointment_id, no_show,
    (age - avg(age) OVER ()) / coalesce(nullif(stddev_pop(age) OVER (), 0), 1) AS age_z,
    (lead_time_days - avg(lead_time_days) OVER ())
        / coalesce(nullif(stddev_pop(lead_time_days) OVER (), 0), 1) AS lead_time_z,
    [list_position(all_tags, tag) + 1 FOR tag IN tags] AS hot_positions,
    (length(all_tags) + 2)::INTEGER AS n_positions,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY no_show)) AS class_weight
FROM placed
