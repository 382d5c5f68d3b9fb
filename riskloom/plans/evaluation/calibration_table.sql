SELECT model, least(floor(10 * score), 9)::INT AS band, count(*) AS n_rows,
       avg(score) AS mean_score, avg(label) AS default_rate,
       sum((score - label) ** 2) / sum(count(*)) OVER (PARTITION BY model) AS brier_part
FROM {{labelled_calls}}
GROUP BY model, band
