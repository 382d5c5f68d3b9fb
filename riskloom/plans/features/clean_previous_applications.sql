SELECT sk_id_prev, sk_id_curr, days_first_drawing, days_first_due, days_last_due_1st_version,
       days_last_due, days_termination, app_credit_perc
FROM {{cleaned_previous_rows}}
