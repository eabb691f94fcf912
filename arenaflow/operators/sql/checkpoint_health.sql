-- Per job, as of the newest instant in the table: distinct completed and failed
-- checkpoints, and the duration and age of the completed one with the greatest id.
WITH clock AS (
  SELECT greatest(max(triggered_at), max(latest_ack_at)) AS as_of FROM checkpoint_history
)
SELECT job_id,
       count(DISTINCT checkpoint_id) FILTER (WHERE status = 'COMPLETED') AS completed,
       count(DISTINCT checkpoint_id) FILTER (WHERE status = 'FAILED') AS failed,
       arg_max(end_to_end_duration_ms, checkpoint_id) FILTER (WHERE status = 'COMPLETED') AS last_duration_ms,
       (epoch_us((SELECT as_of FROM clock))
        - epoch_us(arg_max(latest_ack_at, checkpoint_id) FILTER (WHERE status = 'COMPLETED'))) / 1e6 AS last_age_seconds
FROM checkpoint_history
GROUP BY job_id
