WITH cells AS (
    SELECT feature, value, coalesce(median(value) OVER (PARTITION BY feature), 0) AS median
    FROM {{application_numbers}}
    WHERE is_train
)
SELECT feature, count(*) - count(value) AS n_missing, median,
       if(min(value) < max(value), avg(coalesce(value, median)), median) AS mean,
       if(min(value) < max(value), stddev_pop(coalesce(value, median)), 1) AS scale,
       min(value) IS NOT DISTINCT FROM max(value) AS is_constant
FROM cells
GROUP BY feature, median
