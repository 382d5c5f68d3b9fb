SELECT sk_id_prev, sk_id_curr, num_instalment_number, dpd, dbd, payment_difference, payment_ratio
FROM {{measured_payment_rows}}
