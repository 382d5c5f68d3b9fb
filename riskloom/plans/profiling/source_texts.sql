-- Every value of every text column of the sources, with the place of its column among those.
SELECT 'application_train' AS table_name, sk_id_curr, unnest(range(7)) AS column_order,
       unnest([
           'name_contract_type', 'flag_own_car', 'name_income_type', 'name_education_type',
           'name_family_status', 'occupation_type', 'organization_type']) AS column_name,
       unnest([
           name_contract_type, flag_own_car, name_income_type, name_education_type,
           name_family_status, occupation_type, organization_type]) AS value
FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, sk_id_curr, unnest(range(7)) AS column_order,
       unnest([
           'name_contract_type', 'flag_own_car', 'name_income_type', 'name_education_type',
           'name_family_status', 'occupation_type', 'organization_type']) AS column_name,
       unnest([
           name_contract_type, flag_own_car, name_income_type, name_education_type,
           name_family_status, occupation_type, organization_type]) AS value
FROM application_test
UNION ALL
SELECT 'bureau' AS table_name, sk_id_curr, unnest(range(3)) AS column_order,
       unnest(['credit_active', 'credit_currency', 'credit_type']) AS column_name,
       unnest([credit_active, credit_currency, credit_type]) AS value
FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, NULL AS sk_id_curr, unnest(range(1)) AS column_order,
       unnest(['status']) AS column_name,
       unnest([status]) AS value
FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, sk_id_curr, unnest(range(5)) AS column_order,
       unnest([
           'name_contract_type', 'name_contract_status', 'code_reject_reason',
           'name_goods_category', 'channel_type']) AS column_name,
       unnest([
           name_contract_type, name_contract_status, code_reject_reason, name_goods_category,
           channel_type]) AS value
FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, sk_id_curr, unnest(range(1)) AS column_order,
       unnest(['name_contract_status']) AS column_name,
       unnest([name_contract_status]) AS value
FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, sk_id_curr, unnest(range(1)) AS column_order,
       unnest(['name_contract_status']) AS column_name,
       unnest([name_contract_status]) AS value
FROM credit_card_balance
