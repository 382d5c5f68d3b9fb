SELECT sk_id_curr,
       count(DISTINCT num_instalment_version) AS instal_num_instalment_version_nunique,
       max(num_instalment_number) AS instal_num_instalment_number_max,
       avg(num_instalment_number) AS instal_num_instalment_number_mean,
       min(days_instalment) AS instal_days_instalment_min,
       max(days_instalment) AS instal_days_instalment_max,
       avg(days_instalment) AS instal_days_instalment_mean,
       min(days_entry_payment) AS instal_days_entry_payment_min,
       max(days_entry_payment) AS instal_days_entry_payment_max,
       avg(days_entry_payment) AS instal_days_entry_payment_mean,
       min(amt_instalment) AS instal_amt_instalment_min,
       max(amt_instalment) AS instal_amt_instalment_max,
       avg(amt_instalment) AS instal_amt_instalment_mean,
       coalesce(sum(amt_instalment), 0) AS instal_amt_instalment_sum,
       min(amt_payment) AS instal_amt_payment_min,
       max(amt_payment) AS instal_amt_payment_max,
       avg(amt_payment) AS instal_amt_payment_mean,
       coalesce(sum(amt_payment), 0) AS instal_amt_payment_sum,
       max(dpd) AS instal_dpd_max,
       avg(dpd) AS instal_dpd_mean,
       coalesce(sum(dpd), 0) AS instal_dpd_sum,
       max(dbd) AS instal_dbd_max,
       avg(dbd) AS instal_dbd_mean,
       coalesce(sum(dbd), 0) AS instal_dbd_sum,
       max(payment_difference) AS instal_payment_difference_max,
       avg(payment_difference) AS instal_payment_difference_mean,
       coalesce(sum(payment_difference), 0) AS instal_payment_difference_sum,
       min(payment_ratio) AS instal_payment_ratio_min,
       max(payment_ratio) AS instal_payment_ratio_max,
       avg(payment_ratio) AS instal_payment_ratio_mean
FROM {{measured_payment_rows}}
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
