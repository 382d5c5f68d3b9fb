-- Every feature of every applicant in long form, at single precision.
WITH fixed AS {{fixed_features}}, levels AS {{text_levels}}, applicants AS (
    SELECT is_train, sk_id_curr, target FROM fixed
), history_shares AS {{history_category_shares}}, prefixes(table_name, prefix) AS (
    VALUES ('bureau', 'bureau_'), ('previous_application', 'prev_'), ('pos_cash_balance', 'pos_'),
           ('credit_card_balance', 'cc_')
), cells AS (
    SELECT is_train, sk_id_curr, target, feature, value
    FROM fixed UNPIVOT INCLUDE NULLS (
        value FOR feature IN (COLUMNS(* EXCLUDE (is_train, sk_id_curr, target))))
    UNION ALL
    SELECT is_train, sk_id_curr, target, indicator, (ordinal IS NOT NULL)::INT
    FROM applicants JOIN levels ON table_name = 'application'
    LEFT JOIN {{one_hot_applications}} USING (is_train, sk_id_curr, indicator)
    UNION ALL
    SELECT is_train, sk_id_curr, target, 'bureau_' || indicator || '_mean_mean', share
    FROM applicants JOIN levels ON table_name = 'bureau_balance'
    LEFT JOIN {{bureau_status_shares}} USING (sk_id_curr, level)
    UNION ALL
    SELECT is_train, sk_id_curr, target, prefix || indicator || '_mean',
           coalesce(share, 0 * max(share) OVER (PARTITION BY sk_id_curr, table_name))
    FROM applicants JOIN levels ON true JOIN prefixes USING (table_name)
    LEFT JOIN history_shares USING (table_name, sk_id_curr, column_name, level)
)
SELECT * REPLACE (value::FLOAT::DOUBLE AS value) FROM cells
