-- Each application's own numbers in long form, with null for every kind of gap.
SELECT is_train, sk_id_curr, feature, value
FROM {{application_features}} UNPIVOT INCLUDE NULLS (value FOR feature IN (
    cnt_children, amt_income_total, amt_credit, amt_annuity, amt_goods_price, days_birth,
    days_employed, own_car_age, cnt_fam_members, region_rating, ext_score_1, ext_score_2,
    ext_score_3, flag_phone, amt_savings))
