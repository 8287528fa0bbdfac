SELECT group_column, group_value, count(*) AS total, sum(no_show)::BIGINT AS no_shows,
    avg(no_show) AS no_show_rate
FROM (
    UNPIVOT master ON gender, education_level, zip_code, plan_name, city, screening_name
    INTO NAME group_column VALUE group_value
)
GROUP BY ALL
