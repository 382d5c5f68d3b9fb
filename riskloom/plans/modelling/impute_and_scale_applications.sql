SELECT is_train, sk_id_curr, feature, value IS NULL AS was_missing,
       coalesce(value, median) AS filled, (filled - mean) / scale AS scaled
FROM {{application_numbers}} JOIN {{application_scaling}} USING (feature)
