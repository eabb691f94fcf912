-- Per sample instant: total duplicates, total producer deliveries, lowest watermark.
WITH clean AS ({clean_metric_samples})
SELECT timezone('UTC', sampled_at) AS sampled_at,
       sum(value) FILTER (WHERE metric = 'duplicate_events') AS duplicate_events,
       sum(value) FILTER (WHERE metric = 'producer_deliveries') AS producer_deliveries,
       min(value) FILTER (WHERE metric = 'watermark_ms') AS watermark_ms
FROM clean
WHERE metric IN ('duplicate_events', 'producer_deliveries', 'watermark_ms')
GROUP BY sampled_at
