SELECT sk_id_bureau, min(months_balance) AS months_balance_min,
       max(months_balance) AS months_balance_max, count(*) AS months_balance_size,
       avg((coalesce(status, 'nan') = '0')::INT) AS status_0_mean,
       avg((coalesce(status, 'nan') = '1')::INT) AS status_1_mean,
       avg((coalesce(status, 'nan') = '2')::INT) AS status_2_mean,
       avg((coalesce(status, 'nan') = '3')::INT) AS status_3_mean,
       avg((coalesce(status, 'nan') = '4')::INT) AS status_4_mean,
       avg((coalesce(status, 'nan') = '5')::INT) AS status_5_mean,
       avg((coalesce(status, 'nan') = 'C')::INT) AS status_c_mean,
       avg((coalesce(status, 'nan') = 'X')::INT) AS status_x_mean,
       avg((coalesce(status, 'nan') = 'nan')::INT) AS status_nan_mean
FROM bureau_balance
WHERE sk_id_bureau IS NOT NULL
GROUP BY sk_id_bureau
