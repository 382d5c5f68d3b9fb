WITH children(table_name, key_column, id) AS (
    SELECT 'bureau', 'sk_id_curr', sk_id_curr FROM bureau
    UNION ALL
    SELECT 'previous_application', 'sk_id_curr', sk_id_curr FROM previous_application
    UNION ALL
    SELECT 'pos_cash_balance', 'sk_id_curr', sk_id_curr FROM pos_cash_balance
    UNION ALL
    SELECT 'installments_payments', 'sk_id_curr', sk_id_curr FROM installments_payments
    UNION ALL
    SELECT 'credit_card_balance', 'sk_id_curr', sk_id_curr FROM credit_card_balance
    UNION ALL
    SELECT 'pos_cash_balance', 'sk_id_prev', sk_id_prev FROM pos_cash_balance
    UNION ALL
    SELECT 'installments_payments', 'sk_id_prev', sk_id_prev FROM installments_payments
    UNION ALL
    SELECT 'credit_card_balance', 'sk_id_prev', sk_id_prev FROM credit_card_balance
    UNION ALL
    SELECT 'bureau_balance', 'sk_id_bureau', sk_id_bureau FROM bureau_balance
), parents(key_column, id, known) AS (
    SELECT 'sk_id_curr', sk_id_curr, true FROM application_train
    UNION SELECT 'sk_id_curr', sk_id_curr, true FROM application_test
    UNION SELECT 'sk_id_prev', sk_id_prev, true FROM previous_application
    UNION SELECT 'sk_id_bureau', sk_id_bureau, true FROM bureau
), different(table_name, n_different) AS (
    SELECT 'bureau', count(*) FROM (SELECT DISTINCT * FROM bureau)
    UNION ALL
    SELECT 'bureau_balance', count(*) FROM (SELECT DISTINCT * FROM bureau_balance)
    UNION ALL
    SELECT 'previous_application', count(*) FROM (SELECT DISTINCT * FROM previous_application)
    UNION ALL
    SELECT 'pos_cash_balance', count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)
    UNION ALL
    SELECT 'installments_payments', count(*) FROM (SELECT DISTINCT * FROM installments_payments)
    UNION ALL
    SELECT 'credit_card_balance', count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)
), linked AS (
    SELECT *, count(id) OVER (PARTITION BY table_name, key_column, id) AS rows_of_key
    FROM children LEFT JOIN parents USING (key_column, id)
)
SELECT table_name, key_column, count(*) AS n_rows, count(*) - count(id) AS null_keys,
       count(DISTINCT id) AS distinct_keys,
       count(DISTINCT id) FILTER (known IS NULL) AS orphan_keys,
       count(id) FILTER (known IS NULL) AS orphan_rows, max(rows_of_key) AS max_rows_per_key,
       count(*) - any_value(n_different) AS repeated_rows
FROM linked JOIN different USING (table_name)
GROUP BY ALL
