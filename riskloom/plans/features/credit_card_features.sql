WITH states AS (
    SELECT * REPLACE (
        nullif(amt_balance, 'NaN') AS amt_balance,
        nullif(amt_drawings, 'NaN') AS amt_drawings,
        nullif(amt_drawings_atm, 'NaN') AS amt_drawings_atm,
        nullif(amt_min_due, 'NaN') AS amt_min_due,
        nullif(amt_payment, 'NaN') AS amt_payment)
    FROM credit_card_balance
)
SELECT sk_id_curr,
       min(months_balance) AS cc_months_balance_min,
       max(months_balance) AS cc_months_balance_max,
       avg(months_balance) AS cc_months_balance_mean,
       coalesce(sum(months_balance), 0)::BIGINT AS cc_months_balance_sum,
       var_samp(months_balance) AS cc_months_balance_var,
       min(amt_balance) AS cc_amt_balance_min,
       max(amt_balance) AS cc_amt_balance_max,
       avg(amt_balance) AS cc_amt_balance_mean,
       coalesce(sum(amt_balance), 0) AS cc_amt_balance_sum,
       var_samp(amt_balance) AS cc_amt_balance_var,
       min(amt_credit_limit) AS cc_amt_credit_limit_min,
       max(amt_credit_limit) AS cc_amt_credit_limit_max,
       avg(amt_credit_limit) AS cc_amt_credit_limit_mean,
       coalesce(sum(amt_credit_limit), 0)::BIGINT AS cc_amt_credit_limit_sum,
       var_samp(amt_credit_limit) AS cc_amt_credit_limit_var,
       min(amt_drawings) AS cc_amt_drawings_min,
       max(amt_drawings) AS cc_amt_drawings_max,
       avg(amt_drawings) AS cc_amt_drawings_mean,
       coalesce(sum(amt_drawings), 0) AS cc_amt_drawings_sum,
       var_samp(amt_drawings) AS cc_amt_drawings_var,
       min(amt_drawings_atm) AS cc_amt_drawings_atm_min,
       max(amt_drawings_atm) AS cc_amt_drawings_atm_max,
       avg(amt_drawings_atm) AS cc_amt_drawings_atm_mean,
       coalesce(sum(amt_drawings_atm), 0) AS cc_amt_drawings_atm_sum,
       var_samp(amt_drawings_atm) AS cc_amt_drawings_atm_var,
       min(amt_min_due) AS cc_amt_min_due_min,
       max(amt_min_due) AS cc_amt_min_due_max,
       avg(amt_min_due) AS cc_amt_min_due_mean,
       coalesce(sum(amt_min_due), 0) AS cc_amt_min_due_sum,
       var_samp(amt_min_due) AS cc_amt_min_due_var,
       min(amt_payment) AS cc_amt_payment_min,
       max(amt_payment) AS cc_amt_payment_max,
       avg(amt_payment) AS cc_amt_payment_mean,
       coalesce(sum(amt_payment), 0) AS cc_amt_payment_sum,
       var_samp(amt_payment) AS cc_amt_payment_var,
       min(cnt_drawings) AS cc_cnt_drawings_min,
       max(cnt_drawings) AS cc_cnt_drawings_max,
       avg(cnt_drawings) AS cc_cnt_drawings_mean,
       coalesce(sum(cnt_drawings), 0)::BIGINT AS cc_cnt_drawings_sum,
       var_samp(cnt_drawings) AS cc_cnt_drawings_var,
       min(sk_dpd) AS cc_sk_dpd_min,
       max(sk_dpd) AS cc_sk_dpd_max,
       avg(sk_dpd) AS cc_sk_dpd_mean,
       coalesce(sum(sk_dpd), 0)::BIGINT AS cc_sk_dpd_sum,
       var_samp(sk_dpd) AS cc_sk_dpd_var,
       min(sk_dpd_def) AS cc_sk_dpd_def_min,
       max(sk_dpd_def) AS cc_sk_dpd_def_max,
       avg(sk_dpd_def) AS cc_sk_dpd_def_mean,
       coalesce(sum(sk_dpd_def), 0)::BIGINT AS cc_sk_dpd_def_sum,
       var_samp(sk_dpd_def) AS cc_sk_dpd_def_var
FROM states
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
