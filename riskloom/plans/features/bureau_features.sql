WITH credits AS (
    SELECT * REPLACE (
        nullif(days_credit_enddate, 'NaN') AS days_credit_enddate,
        nullif(days_enddate_fact, 'NaN') AS days_enddate_fact,
        nullif(amt_credit_max_overdue, 'NaN') AS amt_credit_max_overdue,
        nullif(amt_credit_sum, 'NaN') AS amt_credit_sum,
        nullif(amt_credit_sum_debt, 'NaN') AS amt_credit_sum_debt,
        nullif(amt_credit_sum_limit, 'NaN') AS amt_credit_sum_limit,
        nullif(amt_credit_sum_overdue, 'NaN') AS amt_credit_sum_overdue,
        nullif(amt_annuity, 'NaN') AS amt_annuity)
    FROM bureau
)
SELECT sk_id_curr,
       min(days_credit) AS bureau_days_credit_min,
       max(days_credit) AS bureau_days_credit_max,
       avg(days_credit) AS bureau_days_credit_mean,
       var_samp(days_credit) AS bureau_days_credit_var,
       min(days_credit_enddate) AS bureau_days_credit_enddate_min,
       max(days_credit_enddate) AS bureau_days_credit_enddate_max,
       avg(days_credit_enddate) AS bureau_days_credit_enddate_mean,
       avg(days_credit_update) AS bureau_days_credit_update_mean,
       max(credit_day_overdue) AS bureau_credit_day_overdue_max,
       avg(credit_day_overdue) AS bureau_credit_day_overdue_mean,
       avg(amt_credit_max_overdue) AS bureau_amt_credit_max_overdue_mean,
       max(amt_credit_sum) AS bureau_amt_credit_sum_max,
       avg(amt_credit_sum) AS bureau_amt_credit_sum_mean,
       coalesce(sum(amt_credit_sum), 0) AS bureau_amt_credit_sum_sum,
       max(amt_credit_sum_debt) AS bureau_amt_credit_sum_debt_max,
       avg(amt_credit_sum_debt) AS bureau_amt_credit_sum_debt_mean,
       coalesce(sum(amt_credit_sum_debt), 0) AS bureau_amt_credit_sum_debt_sum,
       avg(amt_credit_sum_limit) AS bureau_amt_credit_sum_limit_mean,
       coalesce(sum(amt_credit_sum_limit), 0) AS bureau_amt_credit_sum_limit_sum,
       avg(amt_credit_sum_overdue) AS bureau_amt_credit_sum_overdue_mean,
       max(amt_annuity) AS bureau_amt_annuity_max,
       avg(amt_annuity) AS bureau_amt_annuity_mean,
       coalesce(sum(cnt_credit_prolong), 0)::BIGINT AS bureau_cnt_credit_prolong_sum,
       min(months_balance_min) AS bureau_months_balance_min_min,
       max(months_balance_max) AS bureau_months_balance_max_max,
       avg(months_balance_size) AS bureau_months_balance_size_mean,
       coalesce(sum(months_balance_size), 0)::BIGINT AS bureau_months_balance_size_sum
FROM credits LEFT JOIN {{bureau_balance_features}} USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
