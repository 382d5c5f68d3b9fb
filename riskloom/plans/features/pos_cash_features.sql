WITH states AS (
    SELECT * REPLACE (
        nullif(cnt_instalment, 'NaN') AS cnt_instalment,
        nullif(cnt_instalment_future, 'NaN') AS cnt_instalment_future)
    FROM pos_cash_balance
)
SELECT sk_id_curr,
       min(months_balance) AS pos_months_balance_min,
       max(months_balance) AS pos_months_balance_max,
       count(*) AS pos_months_balance_size,
       max(cnt_instalment) AS pos_cnt_instalment_max,
       avg(cnt_instalment) AS pos_cnt_instalment_mean,
       max(cnt_instalment_future) AS pos_cnt_instalment_future_max,
       avg(cnt_instalment_future) AS pos_cnt_instalment_future_mean,
       max(sk_dpd) AS pos_sk_dpd_max,
       avg(sk_dpd) AS pos_sk_dpd_mean,
       max(sk_dpd_def) AS pos_sk_dpd_def_max,
       avg(sk_dpd_def) AS pos_sk_dpd_def_mean
FROM states
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
