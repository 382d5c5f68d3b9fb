WITH granted AS (
    SELECT DISTINCT sk_id_prev, nullif(amt_credit, 'NaN') AS amt_credit FROM previous_application
), loans AS (
    SELECT sk_id_curr, avg(dpd) AS dpd_mean, bool_or(dpd > 0) AS late,
           coalesce(sum(amt_payment), 0) / nullif(amt_credit + 1e-5, 0) AS repaid
    FROM {{measured_payment_rows}} LEFT JOIN granted USING (sk_id_prev)
    WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL
    GROUP BY sk_id_curr, sk_id_prev, amt_credit
)
SELECT sk_id_curr, count(*) AS n_loans, count(*) FILTER (late) AS late_loans,
       avg(dpd_mean) AS dpd_mean_mean, max(dpd_mean) AS dpd_mean_max, min(repaid) AS repaid_min,
       avg(repaid) AS repaid_mean
FROM loans
GROUP BY sk_id_curr
