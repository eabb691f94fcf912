-- Lag per partition and sample, and the drain form summed per instant.
SELECT timezone('UTC', sampled_at) AS sampled_at, topic, partition_id, end_offset,
       greatest(0, end_offset - CASE WHEN committed_offset >= 0 THEN committed_offset ELSE low_offset END) AS lag,
       greatest(0, end_offset - greatest(low_offset, committed_offset)) AS drain_lag,
       sum(greatest(0, end_offset - greatest(low_offset, committed_offset))) OVER (PARTITION BY sampled_at) = 0 AS drained
FROM partition_offsets
