-- Reset-aware per-second rate of producer_deliveries over the trailing minute (t - 60 s, t].
WITH clean AS ({clean_metric_samples}),
series AS (
  SELECT labels_text, sampled_at, value,
         CASE WHEN lag(value) OVER w IS NULL THEN 0.0
              WHEN value >= lag(value) OVER w THEN value - lag(value) OVER w
              ELSE value END AS inc
  FROM clean WHERE metric = 'producer_deliveries'
  WINDOW w AS (PARTITION BY labels_text ORDER BY sampled_at)
), spans AS (
  SELECT labels_text, sampled_at,
         count(*) OVER s AS n, min(sampled_at) OVER s AS first_at, sum(inc) OVER s AS total, first(inc) OVER s AS first_inc
  FROM series
  WINDOW s AS (PARTITION BY labels_text ORDER BY sampled_at RANGE BETWEEN INTERVAL '59.999999 seconds' PRECEDING AND CURRENT ROW)
)
SELECT labels_text, timezone('UTC', sampled_at) AS sampled_at,
       greatest((total - first_inc) / ((epoch_us(sampled_at) - epoch_us(first_at)) / 1e6), 0.0) AS rate
FROM spans WHERE n >= 2
