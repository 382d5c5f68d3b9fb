WITH texts AS {{source_texts}}, saved AS (
    SELECT column_name, value, column_name || '_' || value AS indicator,
           (row_number() OVER (ORDER BY column_order, value))::INT AS ordinal
    FROM texts WHERE table_name = 'application_train' AND value IS NOT NULL
    GROUP BY column_name, column_order, value
)
SELECT sk_id_curr, column_name, indicator, ordinal, value IS NOT NULL AND ordinal IS NULL AS unseen
FROM texts LEFT JOIN saved USING (column_name, value)
WHERE table_name = 'application_test'
