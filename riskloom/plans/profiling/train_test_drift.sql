WITH numbers AS {{application_numbers}}, ranked AS (
    SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS at_or_below,
           count(*) OVER (PARTITION BY feature) AS n_values
    FROM numbers WHERE is_train AND value IS NOT NULL
), edges AS (
    SELECT feature, min(value) AS edge
    FROM ranked JOIN range(1, 10) tenths(k) ON 10 * at_or_below >= k * n_values
    GROUP BY feature, k
), binned AS (
    SELECT feature AS column_name, is_train,
           CASE WHEN value IS NOT NULL THEN (
               SELECT count(*) FROM edges WHERE feature = numbers.feature AND edge < value
           )::VARCHAR END AS bin
    FROM numbers
    UNION ALL
    SELECT column_name, table_name = 'application_train', value
    FROM {{source_texts}} WHERE starts_with(table_name, 'application')
), shares AS (
    SELECT column_name, bin,
           count(*) FILTER (is_train) / greatest((SELECT count(*) FROM application_train), 1) AS a,
           count(*) FILTER (NOT is_train)
               / greatest((SELECT count(*) FROM application_test), 1) AS b
    FROM binned GROUP BY column_name, bin
)
SELECT column_name, count(*)::INT AS n_bins, sum(if(bin IS NULL, a, 0)) AS train_missing,
       sum(if(bin IS NULL, b, 0)) AS test_missing,
       sum((greatest(b, 1e-4) - greatest(a, 1e-4)) * ln(greatest(b, 1e-4) / greatest(a, 1e-4)))
           AS psi
FROM shares
GROUP BY column_name
