SELECT is_train, sk_id_curr, feature, (coalesce(value, median) - mean) / scale AS value
FROM {{feature_values}} JOIN {{fit_preprocessing}} USING (feature)
