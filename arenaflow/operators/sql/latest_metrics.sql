-- Newest sample of every series within the last hour before the newest scrape.
WITH clean AS ({clean_metric_samples}),
clock AS (SELECT max(sampled_at) AS as_of FROM metric_scrapes),
recent AS (
  SELECT * FROM clean
  WHERE sampled_at > (SELECT as_of FROM clock) - INTERVAL 1 HOUR AND sampled_at <= (SELECT as_of FROM clock)
)
SELECT metric, labels_text, timezone('UTC', max(sampled_at)) AS sampled_at, arg_max(value, sampled_at) AS value
FROM recent
GROUP BY metric, labels_text
