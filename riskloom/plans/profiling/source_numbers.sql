-- Every value of every numeric source column, nulls and NaN included.
SELECT 'application_train' AS table_name, column_name, value::DOUBLE AS value
FROM application_train UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    sk_id_curr, target, cnt_children, amt_income_total, amt_credit, amt_annuity, amt_goods_price,
    days_birth, days_employed, own_car_age, cnt_fam_members, region_rating, ext_score_1,
    ext_score_2, ext_score_3, flag_phone, amt_savings))
UNION ALL
SELECT 'application_test' AS table_name, column_name, value::DOUBLE AS value
FROM application_test UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    sk_id_curr, cnt_children, amt_income_total, amt_credit, amt_annuity, amt_goods_price,
    days_birth, days_employed, own_car_age, cnt_fam_members, region_rating, ext_score_1,
    ext_score_2, ext_score_3, flag_phone, amt_savings))
UNION ALL
SELECT 'bureau' AS table_name, column_name, value::DOUBLE AS value
FROM bureau UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    sk_id_bureau, sk_id_curr, days_credit, credit_day_overdue, days_credit_enddate,
    days_enddate_fact, amt_credit_max_overdue, cnt_credit_prolong, amt_credit_sum,
    amt_credit_sum_debt, amt_credit_sum_limit, amt_credit_sum_overdue, days_credit_update,
    amt_annuity))
UNION ALL
SELECT 'bureau_balance' AS table_name, column_name, value::DOUBLE AS value
FROM bureau_balance UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    sk_id_bureau, months_balance))
UNION ALL
SELECT 'previous_application' AS table_name, column_name, value::DOUBLE AS value
FROM previous_application UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    sk_id_prev, sk_id_curr, amt_annuity, amt_application, amt_credit, amt_down_payment,
    amt_goods_price, hour_appr_process_start, rate_down_payment, days_decision, cnt_payment,
    days_first_drawing, days_first_due, days_last_due_1st_version, days_last_due, days_termination))
UNION ALL
SELECT 'pos_cash_balance' AS table_name, column_name, value::DOUBLE AS value
FROM pos_cash_balance UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    sk_id_prev, sk_id_curr, months_balance, cnt_instalment, cnt_instalment_future, sk_dpd,
    sk_dpd_def))
UNION ALL
SELECT 'installments_payments' AS table_name, column_name, value::DOUBLE AS value
FROM installments_payments UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    sk_id_prev, sk_id_curr, num_instalment_version, num_instalment_number, days_instalment,
    days_entry_payment, amt_instalment, amt_payment))
UNION ALL
SELECT 'credit_card_balance' AS table_name, column_name, value::DOUBLE AS value
FROM credit_card_balance UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    sk_id_prev, sk_id_curr, months_balance, amt_balance, amt_credit_limit, amt_drawings,
    amt_drawings_atm, amt_min_due, amt_payment, cnt_drawings, sk_dpd, sk_dpd_def))
