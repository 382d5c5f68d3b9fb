WITH cleaned AS (
    SELECT * REPLACE (
        nullif(num_instalment_version, 'NaN') AS num_instalment_version,
        nullif(days_instalment, 'NaN') AS days_instalment,
        nullif(days_entry_payment, 'NaN') AS days_entry_payment,
        nullif(amt_instalment, 'NaN') AS amt_instalment,
        nullif(amt_payment, 'NaN') AS amt_payment)
    FROM installments_payments
)
SELECT *,
       if(days_entry_payment > days_instalment, days_entry_payment - days_instalment, 0) AS dpd,
       if(days_entry_payment < days_instalment, days_instalment - days_entry_payment, 0) AS dbd,
       amt_instalment - amt_payment AS payment_difference,
       amt_payment / nullif(amt_instalment + 1e-5, 0) AS payment_ratio
FROM cleaned
