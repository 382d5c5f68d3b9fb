SELECT sk_id_curr, window_days, count(*) AS n_rows, max(dpd) AS dpd_max, avg(dpd) AS dpd_mean,
       coalesce(sum(payment_difference), 0) AS payment_difference_sum
FROM {{measured_payment_rows}}
JOIN (VALUES (90), (365), (1095)) spans(window_days) ON days_instalment BETWEEN -window_days AND 0
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr, window_days
