WITH flagged AS (
    SELECT is_train, target,
           EXISTS (FROM bureau WHERE sk_id_curr = own.sk_id_curr) AS has_bureau,
           EXISTS (FROM previous_application WHERE sk_id_curr = own.sk_id_curr) AS has_prev,
           EXISTS (FROM pos_cash_balance WHERE sk_id_curr = own.sk_id_curr) AS has_pos,
           EXISTS (FROM installments_payments WHERE sk_id_curr = own.sk_id_curr) AS has_instal,
           EXISTS (FROM credit_card_balance WHERE sk_id_curr = own.sk_id_curr) AS has_cc
    FROM {{application_features}} own
)
SELECT is_train, has_bureau, has_prev, has_pos, has_instal, has_cc, count(*) AS applicants,
       count(*) / sum(count(*)) OVER (PARTITION BY is_train) AS share, avg(target) AS default_rate
FROM flagged
GROUP BY is_train, has_bureau, has_prev, has_pos, has_instal, has_cc
