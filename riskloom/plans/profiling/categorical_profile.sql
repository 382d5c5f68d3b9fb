SELECT regexp_replace(table_name, '_(train|test)$', '') AS table_name, column_name,
       count(DISTINCT value) AS n_distinct, count(*) - count(value) AS n_null,
       count(DISTINCT value) < 50 AS is_categorical,
       count(DISTINCT nullif(value, 'nan')) + 1 AS n_indicators
FROM {{source_texts}}
GROUP BY 1, 2
