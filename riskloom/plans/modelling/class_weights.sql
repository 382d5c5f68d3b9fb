SELECT sk_id_curr, target,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY target)) AS balanced_weight,
       if(target = 1, sum(1 - target) OVER () / sum(target) OVER (), 1) AS positive_weight,
       if(target = 1, sum(1 - target) OVER () / (sum(target) OVER () + 1e-5), 1) AS loss_weight
FROM application_train
