WITH marked AS (
    SELECT table_name, column_name, nullif(value, 'NaN') AS number,
           CASE WHEN starts_with(column_name, 'days_') THEN nullif(number, 365243) ELSE number END
               AS kept
    FROM {{source_numbers}}
    WHERE column_name NOT IN ('sk_id_curr', 'sk_id_prev', 'sk_id_bureau')
)
SELECT table_name, column_name, count(kept) AS n_values, count(*) - count(number) AS n_missing,
       count(number) - count(kept) AS n_no_date, min(kept) AS min_value, median(kept) AS median,
       max(kept) AS max_value, avg(kept) AS mean, stddev_pop(kept) AS deviation
FROM marked
GROUP BY ALL
