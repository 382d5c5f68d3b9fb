WITH stacked AS (
    SELECT true AS is_train, * FROM application_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM application_test
), cleaned AS (
    SELECT is_train, sk_id_curr,
           cnt_children,
           nullif(amt_income_total, 'NaN') AS amt_income_total,
           nullif(amt_credit, 'NaN') AS amt_credit,
           nullif(amt_annuity, 'NaN') AS amt_annuity,
           nullif(amt_goods_price, 'NaN') AS amt_goods_price,
           days_birth,
           nullif(days_employed, 365243) AS days_employed,
           nullif(own_car_age, 'NaN') AS own_car_age,
           nullif(cnt_fam_members, 'NaN') AS cnt_fam_members,
           region_rating,
           nullif(ext_score_1, 'NaN') AS ext_score_1,
           nullif(ext_score_2, 'NaN') AS ext_score_2,
           nullif(ext_score_3, 'NaN') AS ext_score_3,
           flag_phone,
           nullif(amt_savings, 'NaN') AS amt_savings,
           target
    FROM stacked
)
SELECT * EXCLUDE (target),
       amt_income_total / nullif(amt_credit + 1e-5, 0) AS income_credit_perc,
       amt_income_total / nullif(cnt_fam_members + 1e-5, 0) AS income_per_person,
       amt_annuity / nullif(amt_income_total + 1e-5, 0) AS annuity_income_perc,
       amt_annuity / nullif(amt_credit + 1e-5, 0) AS payment_rate,
       target
FROM cleaned
