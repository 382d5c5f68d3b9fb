SELECT sk_id_curr, count(*) AS n_credits, min(months_balance_min) AS months_min,
       max(months_balance_max) AS months_max, avg(months_balance_size) AS size_mean,
       sum(months_balance_size)::BIGINT AS size_sum,
       avg(status_1_mean + status_2_mean + status_3_mean + status_4_mean + status_5_mean)
           AS arrears_share
FROM bureau JOIN {{bureau_balance_features}} USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
