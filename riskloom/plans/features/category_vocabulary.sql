SELECT table_name, column_name, level,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY place))::INT AS ordinal,
       indicator, n_rows
FROM {{text_levels}}
