WITH cleaned AS (
    SELECT * REPLACE (
        nullif(amt_annuity, 'NaN') AS amt_annuity,
        nullif(amt_application, 'NaN') AS amt_application,
        nullif(amt_credit, 'NaN') AS amt_credit,
        nullif(amt_down_payment, 'NaN') AS amt_down_payment,
        nullif(amt_goods_price, 'NaN') AS amt_goods_price,
        nullif(rate_down_payment, 'NaN') AS rate_down_payment,
        nullif(cnt_payment, 'NaN') AS cnt_payment,
        nullif(nullif(days_first_drawing, 'NaN'), 365243) AS days_first_drawing,
        nullif(nullif(days_first_due, 'NaN'), 365243) AS days_first_due,
        nullif(nullif(days_last_due_1st_version, 'NaN'), 365243) AS days_last_due_1st_version,
        nullif(nullif(days_last_due, 'NaN'), 365243) AS days_last_due,
        nullif(nullif(days_termination, 'NaN'), 365243) AS days_termination)
    FROM previous_application
)
SELECT *, amt_application / nullif(amt_credit + 1e-5, 0) AS app_credit_perc
FROM cleaned
