WITH cells AS {{feature_values}}, ranked AS (
    SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS at_or_below,
           count(*) OVER (PARTITION BY feature) AS n_values
    FROM cells WHERE is_train AND value IS NOT NULL
), edges AS (
    SELECT feature, min(value) AS edge
    FROM ranked JOIN range(1, 10) tenths(k) ON 10 * at_or_below >= k * n_values
    GROUP BY feature, k
), counts AS (
    SELECT feature,
           CASE WHEN value IS NOT NULL THEN (
               SELECT count(*) FROM edges WHERE feature = cells.feature AND edge < value
           ) END AS bin,
           count(*) FILTER (target = 0) AS n_good, count(*) FILTER (target = 1) AS n_bad,
           count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test
    FROM cells GROUP BY 1, 2
), shares AS (
    SELECT feature,
           greatest(n_good / greatest(sum(n_good) OVER own, 1), 1e-4) AS good,
           greatest(n_bad / greatest(sum(n_bad) OVER own, 1), 1e-4) AS bad,
           greatest(n_train / greatest(sum(n_train) OVER own, 1), 1e-4) AS train,
           greatest(n_test / greatest(sum(n_test) OVER own, 1), 1e-4) AS test
    FROM counts
    WINDOW own AS (PARTITION BY feature)
)
SELECT feature, count(*)::INT AS n_bins, sum((bad - good) * ln(bad / good)) AS information_value,
       sum((test - train) * ln(test / train)) AS psi
FROM shares
GROUP BY feature
