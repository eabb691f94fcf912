-- Per sample instant of the last hour before the newest scrape: rate, summed lag, delay p95, checkpoint duration.
WITH clean AS ({clean_metric_samples}),
clock AS (SELECT max(sampled_at) AS as_of FROM metric_scrapes),
recent AS (
  SELECT * FROM clean
  WHERE sampled_at > (SELECT as_of FROM clock) - INTERVAL 1 HOUR AND sampled_at <= (SELECT as_of FROM clock)
)
SELECT timezone('UTC', sampled_at) AS sampled_at,
       max(value) FILTER (WHERE metric = 'persisted_events_per_second') AS events_per_second,
       sum(value) FILTER (WHERE metric = 'committed_lag') AS committed_lag,
       max(value) FILTER (WHERE metric = 'delay_p95_seconds') AS delay_p95_seconds,
       max(value) FILTER (WHERE metric = 'checkpoint_duration_ms') AS checkpoint_duration_ms
FROM recent
GROUP BY sampled_at
