SELECT sk_id_curr,
       min(amt_annuity) AS prev_amt_annuity_min,
       max(amt_annuity) AS prev_amt_annuity_max,
       avg(amt_annuity) AS prev_amt_annuity_mean,
       min(amt_application) AS prev_amt_application_min,
       max(amt_application) AS prev_amt_application_max,
       avg(amt_application) AS prev_amt_application_mean,
       min(amt_credit) AS prev_amt_credit_min,
       max(amt_credit) AS prev_amt_credit_max,
       avg(amt_credit) AS prev_amt_credit_mean,
       min(app_credit_perc) AS prev_app_credit_perc_min,
       max(app_credit_perc) AS prev_app_credit_perc_max,
       avg(app_credit_perc) AS prev_app_credit_perc_mean,
       var_samp(app_credit_perc) AS prev_app_credit_perc_var,
       min(amt_down_payment) AS prev_amt_down_payment_min,
       max(amt_down_payment) AS prev_amt_down_payment_max,
       avg(amt_down_payment) AS prev_amt_down_payment_mean,
       min(amt_goods_price) AS prev_amt_goods_price_min,
       max(amt_goods_price) AS prev_amt_goods_price_max,
       avg(amt_goods_price) AS prev_amt_goods_price_mean,
       min(hour_appr_process_start) AS prev_hour_appr_process_start_min,
       max(hour_appr_process_start) AS prev_hour_appr_process_start_max,
       avg(hour_appr_process_start) AS prev_hour_appr_process_start_mean,
       min(rate_down_payment) AS prev_rate_down_payment_min,
       max(rate_down_payment) AS prev_rate_down_payment_max,
       avg(rate_down_payment) AS prev_rate_down_payment_mean,
       min(days_decision) AS prev_days_decision_min,
       max(days_decision) AS prev_days_decision_max,
       avg(days_decision) AS prev_days_decision_mean,
       avg(cnt_payment) AS prev_cnt_payment_mean,
       coalesce(sum(cnt_payment), 0) AS prev_cnt_payment_sum,
       min(days_first_drawing) AS prev_days_first_drawing_min,
       max(days_first_drawing) AS prev_days_first_drawing_max,
       avg(days_first_drawing) AS prev_days_first_drawing_mean,
       min(days_first_due) AS prev_days_first_due_min,
       max(days_first_due) AS prev_days_first_due_max,
       avg(days_first_due) AS prev_days_first_due_mean,
       min(days_last_due_1st_version) AS prev_days_last_due_1st_version_min,
       max(days_last_due_1st_version) AS prev_days_last_due_1st_version_max,
       avg(days_last_due_1st_version) AS prev_days_last_due_1st_version_mean,
       min(days_last_due) AS prev_days_last_due_min,
       max(days_last_due) AS prev_days_last_due_max,
       avg(days_last_due) AS prev_days_last_due_mean,
       min(days_termination) AS prev_days_termination_min,
       max(days_termination) AS prev_days_termination_max,
       avg(days_termination) AS prev_days_termination_mean
FROM {{cleaned_previous_rows}}
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
