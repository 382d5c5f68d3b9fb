SELECT is_train, sk_id_curr, target,
       (SELECT count(*) FROM installments_payments WHERE sk_id_curr = own.sk_id_curr) AS n_payments,
       COLUMNS('^instal_(dpd|dbd|payment)_')
FROM {{application_features}} own LEFT JOIN {{installment_features}} USING (sk_id_curr)
