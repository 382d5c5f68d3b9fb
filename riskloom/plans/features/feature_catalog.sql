-- Numbers a name by how many before it clean to the same one, which is the whole rule unless such
-- a numbered name is the clean name of another feature.
WITH names AS (
    SELECT json_keys(to_json(fixed)) AS in_order FROM {{fixed_features}} fixed LIMIT 1
), blocks(block, table_name, block_order, part) AS (
    VALUES ('application', 'application', 1, 2), ('bureau', 'bureau_balance', 2, 1),
           ('bureau', 'bureau', 2, 2), ('prev', 'previous_application', 3, 2),
           ('pos', 'pos_cash_balance', 4, 2), ('instal', NULL, 5, 2),
           ('cc', 'credit_card_balance', 6, 2)
), fixed AS (
    SELECT unnest(in_order) AS raw_name, generate_subscripts(in_order, 1) AS place FROM names
), features AS (
    SELECT raw_name, block, block_order, 0 AS part, place
    FROM fixed JOIN blocks ON part = 2 AND block = coalesce(
        nullif(regexp_extract(raw_name, '^(bureau|prev|pos|instal|cc)_', 1), ''), 'application')
    WHERE raw_name NOT IN ('is_train', 'sk_id_curr', 'target')
    UNION ALL
    SELECT if(block = 'application', indicator,
              block || '_' || indicator || repeat('_mean', 3 - part)),
           block, block_order, part, place
    FROM {{text_levels}} JOIN blocks USING (table_name)
), cleaned AS (
    SELECT raw_name, (row_number() OVER (ORDER BY block_order, part, place))::INT AS ordinal, block,
           trim(regexp_replace(raw_name, '[^A-Za-z0-9]+', '_', 'g'), '_') AS clean_name
    FROM features
)
SELECT *, concat_ws('_', clean_name, nullif(row_number() OVER alike, 1)) AS stored_name
FROM cleaned
WINDOW alike AS (PARTITION BY lower(clean_name) ORDER BY ordinal)
