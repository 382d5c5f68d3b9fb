WITH known AS (
    SELECT cutoff_day, sk_id_curr, days_instalment, amt_instalment,
           CASE WHEN days_entry_payment <= cutoff_day THEN days_entry_payment END AS day_paid,
           CASE WHEN days_entry_payment <= cutoff_day THEN amt_payment END AS amount_paid,
           if(day_paid > days_instalment, day_paid - days_instalment, 0) AS days_late
    FROM {{measured_payment_rows}}
    JOIN (VALUES (0), (-180), (-360), (-540), (-720)) cutoffs(cutoff_day)
        ON days_instalment <= cutoff_day
    WHERE sk_id_curr IS NOT NULL
)
SELECT cutoff_day, sk_id_curr, count(*) AS n_rows, count(*) - count(day_paid) AS unpaid_rows,
       max(days_late) AS dpd_max, avg(days_late) AS dpd_mean,
       coalesce(sum(amt_instalment), 0) AS amt_instalment_sum,
       coalesce(sum(amount_paid), 0) AS amt_payment_sum
FROM known
GROUP BY cutoff_day, sk_id_curr
