SELECT texts.table_name = 'application_train' AS is_train, sk_id_curr, texts.column_name, indicator,
       place::INT AS ordinal
FROM {{source_texts}} texts JOIN {{text_levels}} levels
    ON levels.column_name = texts.column_name AND level = coalesce(value, 'nan')
WHERE starts_with(texts.table_name, 'application') AND levels.table_name = 'application'
