-- Current state of each maintenance batch from its ledger rows.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY batch_id
           ORDER BY CASE status WHEN 'success' THEN 2 WHEN 'failed' THEN 1 ELSE 0 END DESC, finished_at DESC NULLS LAST
         ) AS rn
  FROM maintenance_runs
), runs AS (
  SELECT batch_id,
         max(CASE WHEN json_valid(details['run_id']) AND json_type(details['run_id']) = 'VARCHAR'
                  THEN json_extract_string(details['run_id'], '$') END) AS run_id
  FROM maintenance_runs GROUP BY batch_id
), steps AS (
  SELECT batch_id, count(DISTINCT k) FILTER (WHERE k IN ('archive', 'reconcile', 'models', 'export')) AS steps_done
  FROM (SELECT batch_id, unnest(map_keys(details)) AS k FROM maintenance_runs)
  GROUP BY batch_id
)
SELECT r.batch_id, r.status, timezone('UTC', r.started_at) AS started_at, timezone('UTC', r.finished_at) AS finished_at,
       runs.run_id, CAST(coalesce(steps.steps_done, 0) AS INTEGER) AS steps_done
FROM ranked r JOIN runs USING (batch_id) LEFT JOIN steps USING (batch_id)
WHERE r.rn = 1
