-- Finite samples without the __name__ label, one row per (sampled_at, metric, label set);
-- copies of a key keep the greatest value. Labels as sorted entries and as sorted JSON text.
SELECT sampled_at, metric, list_sort(list_filter(map_entries(labels), lambda e: e.key <> '__name__')) AS label_entries,
       to_json(map_from_entries(list_sort(list_filter(map_entries(labels), lambda e: e.key <> '__name__')))) AS labels_text,
       max(value) AS value
FROM metric_scrapes
WHERE isfinite(value)
GROUP BY ALL
